import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillroll.llm.packing import WordIds, pack_documents, plan_sequences

ODD_TEXTS = [
    "a\tb  c d", "<|endoftext|>", "x<|endoftext|> y", "it's IT'S", "É é ́x", "İstanbul ΣΑΣ ß ẞ", "\x1ca \x85b",
    "日本語 テスト", "a" * 300, "", "  ", "don't!!! 'sup foo'bar", "ﬁ ½ ²", "à b", "١٢٣ 12a3",
]


def ids(tokenizer, text):
    return tokenizer.encode(text, add_special_tokens=False).ids


def test_word_ids_equal_those_of_the_whole_text(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    words = WordIds(tokenizer)
    for text in ODD_TEXTS * 2:
        assert np.frombuffer(words.of(text), "<u4").tolist() == ids(tokenizer, text), text

    @settings(max_examples=200, deadline=None)
    @given(st.text(max_size=40))
    def any_text(text):
        assert np.frombuffer(words.of(text), "<u4").tolist() == ids(tokenizer, text)

    any_text()


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 500), max_size=20))
def test_plan_places_each_piece_once(histogram):
    patterns = plan_sequences(histogram, 64)
    placed = Counter()
    for count, lengths in patterns:
        assert sum(lengths) <= 64
        for length in lengths:
            placed[length] += count
    assert placed == Counter(histogram)


def test_sequences_hold_every_id_once(spark, tokenizer_file, prose):
    rows = [(i, prose(n)) for i, n in enumerate([0, 1, 5, 40, 40, 40, 63, 200, 7] * 6)] + [(3, "twice"), (None, None), (99, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS offset", "2 AS block")
    packed = pack_documents(docs, tokenizer_file, sequence_tokens=64, rank_block=4).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = Counter()
    for doc_id, text in rows:
        whole = ids(tokenizer, text or "") + [2]
        for start in range(0, len(whole), 64):
            piece = np.array(whole[start : start + 64], "<u4")
            expected[doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(whole)] += 1
    assert Counter(tuple(r)[:5] for r in packed) == expected
    sequences = defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= 1.1 * sum(r["length"] for r in packed) / 64 + 1


def test_empty_table(spark, tokenizer_file):
    empty = spark.createDataFrame([], "doc_id long, text string")
    result = pack_documents(empty, tokenizer_file)
    assert result.count() == 0 and result.columns[-2:] == ["sequence_id", "offset"]
