import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm.token_alignment import Aligner, align_tokens, with_link_support

ODD_TEXTS = [
    None, "", " ", "  a  b", "a\n b", "a \n b", "日本語 テスト𝄞𝄞 x", "a▁b", "<|endoftext|> <s> </s> <0x41>", "x\x00y", "don't  'll",
    "\t\ta", "a  ", "é́ ​", "\r\n \r\n", "x, y.z ,q", "a.\nB,c", "2². ok",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def aligner(files):
    with open(files[0], encoding="utf-8") as bpe, open(files[1], "rb") as pieces:
        return Aligner(bpe.read(), pieces.read())


def brute_force(aligner, text):
    """Tokens of the whole text at once, compared pair by pair: groups as text, linked id pairs."""
    if not text:
        return "", []
    sides = []
    for ids, known in (
        (aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.a_bytes), (aligner.b.encode(text), aligner.b_bytes)
    ):
        if b"".join(known[i] for i in ids) != (" " + text).encode():
            return "", []
        side, at = [], 0
        for i in ids:
            side.append((i, at, at := at + len(known[i])))
        sides.append(side)
    a, b = sides
    groups, low = [], 0
    for cut in sorted({end for *_, end in a} & {end for *_, end in b}):
        groups.append("|".join(",".join(str(i) for i, _, end in side if low < end <= cut) for side in sides))
        low = cut
    return ";".join(groups), [(i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)]


def check(aligner, text):
    n_a, n_b, n_groups, n_links, groups, links = aligner.whole(text)
    listed, pairs = brute_force(aligner, text)
    assert groups == listed, text
    assert sorted(int.from_bytes(links[i : i + 8], "little") for i in range(0, len(links), 8)) == sorted(i << 32 | j for i, j in pairs)
    sides = [group.split("|") for group in listed.split(";")] if listed else []
    assert (n_a, n_b) == tuple(sum(len(s[k].split(",")) for s in sides) for k in (0, 1))
    assert (n_groups, n_links) == (len(sides), len(pairs))


def test_alignment_equals_brute_force(aligner, prose):
    for text in [*ODD_TEXTS, prose(300)]:
        check(aligner, text)

    @settings(max_examples=500, deadline=None)
    @given(st.text(st.sampled_from("ab é日𝄞\n\t .,'s1▁\x1c\x85²<>"), max_size=14) | st.text(max_size=14))
    def any_text(text):
        check(aligner, text)

    any_text()


def test_a_long_text_is_aligned_in_parts(aligner, prose, monkeypatch):
    text = prose(2000)
    whole = aligner.whole(text)
    monkeypatch.setattr("tillroll.llm.token_alignment._CHUNKS_AT_ONCE", 7)
    monkeypatch.setattr("tillroll.llm.token_alignment._CACHED_CHUNKS", 20)
    assert aligner.whole(text) == whole


@pytest.mark.parametrize("shared_pairs", [1, 30, 100_000])
def test_support_counts_links_of_all_rows(spark, aligner, files, prose, shared_pairs):
    rows = [(i, text) for i, text in enumerate([*ODD_TEXTS, prose(20), prose(90), prose(20)])] + [(None, "a b"), (3, "a b"), (3, "a b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS links", "2 AS pair").repartition(3)
    links = [brute_force(aligner, text)[1] for _, text in rows]
    counts = Counter(pair for found in links for pair in found)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    expected = Counter(
        (doc_id, len(found), sum(counts[p] == highest[p[1]] for p in found), sum(counts[p] for p in found))
        for (doc_id, _), found in zip(rows, links)
    )
    got = with_link_support(align_tokens(docs, *files), shared_pairs).select("doc_id", "n_links", "n_best", "count_sum").collect()
    assert Counter(map(tuple, got)) == expected


def test_empty_table(spark, files):
    assert with_link_support(align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files)).count() == 0
