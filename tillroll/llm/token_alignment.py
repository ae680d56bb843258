"""Aligning the tokens that two tokenizers give the same text.

The first tokenizer is a byte-level BPE (a `tokenizers` file), the second a BPE
with byte fallback (a `sentencepiece` model). Each text is taken with a space in
front, which the second one adds by itself.

Both tokenizers report where in the text a token lies. These spans count whole
characters, so they serve as coarse cuts only: they part the tokens of one chunk of
text from those of the next. Inside a chunk, where tokens may share a character,
the tokens' own bytes tell where each one ends. Positions at which tokens of both
end cut the text into groups; tokens whose bytes overlap are linked.

Neither tokenizer joins a visible character with a single space or line break
after it, so both always end a token there, and most also do between a letter and
a comma or full stop. Texts are aligned chunk by chunk between such places, and
chunks seen before are not tokenised again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import ship_library, stored

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary"
_AT_SPACES = r"(?<=\S)(?=[ \n]\S)"
_AT_STOPS = r"(?<=[A-Za-z])(?=[,.])"
_CHUNKS_AT_ONCE = 50_000
_CACHED_CHUNKS = 250_000  # about 50 MB
_OF_B = 2**30


def byte_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes, in order,
    for the characters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


def align(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For ascending byte positions at which tokens end, the last one of both alike.

    Returns which tokens of a and of b end a group, and the positions in a and b of
    each pair of tokens whose bytes overlap.
    """
    size = int(a_ends[-1]) + 1
    in_a, in_b = np.zeros(size, bool), np.zeros(size, bool)
    in_a[a_ends], in_b[b_ends] = True, True
    # Between one end of either kind and the next lie bytes of exactly one pair.
    cuts = np.flatnonzero(in_a | in_b)
    a_done, b_done = in_a[cuts], in_b[cuts]
    return in_b[a_ends], in_a[b_ends], np.cumsum(a_done) - a_done, np.cumsum(b_done) - b_done


class Aligner:
    """Aligns texts. Remembers the tokens of chunks: ids of a, then marked ids of b; None if a tokenizer changes the bytes."""

    def __init__(self, byte_bpe: str, piece_bpe: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.known: dict[str, bytes | None] = {}
        self.a = Tokenizer.from_str(byte_bpe)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_bpe)
        alphabet = byte_alphabet()
        words = {i: token for token, i in self.a.get_vocab().items()}
        self.a_bytes = [bytes(alphabet.get(c, 0) for c in words.get(i, "")) for i in range(max(words) + 1)]
        pieces = list(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, known))) for known in (self.a_bytes, self.b_bytes))
        self.digits = np.array([str(i) for i in range(max(len(words), len(pieces)) + 1)], "S7").view(np.uint8).reshape(-1, 7)
        joined = any(re.search("[A-Za-z][,.]", piece) for piece in pieces)
        self.cut = re.compile(_AT_SPACES if joined else f"{_AT_SPACES}|{_AT_STOPS}")

    def learn(self, chunks: list[str]) -> None:
        """Tokenise `chunks`, all in one text if that is possible."""
        # Both tokenizers see a chunk as in its own text: after a visible character, or, as here, a letter.
        texts = [chunk if chunk[0] == " " else " a" + chunk for chunk in chunks]
        joined = "".join(texts)
        found, mapped = self.a.encode(joined, add_special_tokens=False), self.b.encode(joined[1:], return_type="offset_mapping")
        a, b = found.ids, mapped["ids"]
        if not b"".join([self.a_bytes[i] for i in a]) == b"".join([self.b_bytes[i] for i in b]) == joined.encode():
            if len(chunks) == 1:
                self.known[chunks[0]] = None
            else:
                for chunk in chunks:
                    self.learn([chunk])
            return
        ends = np.cumsum(list(map(len, texts)))
        # The second tokenizer counts from the text without the space that it adds.
        a_cuts = np.searchsorted([end for _, end in found.offsets], ends, "right").tolist()
        b_cuts = np.searchsorted([end for _, end in mapped["offsets"]], ends - 1, "right").tolist()
        a_ids, b_ids = np.array(a, "<i4").tobytes(), (np.array(b, "<i4") + _OF_B).tobytes()
        a_at = b_at = 0
        for chunk, text, a_end, b_end in zip(chunks, texts, a_cuts, b_cuts):
            added = len(text) > len(chunk)
            self.known[chunk] = a_ids[4 * (a_at + added) : 4 * a_end] + b_ids[4 * (b_at + added) : 4 * b_end]
            a_at, b_at = a_end, b_end

    def part(self, chunks: list[str]) -> tuple[int, int, int, int, str, bytes] | None:
        """`whole` for chunks that follow each other in a text; None if a tokenizer changes their bytes."""
        if len(self.known) > _CACHED_CHUNKS:
            self.known.clear()
        if new := [chunk for chunk in dict.fromkeys(chunks) if chunk not in self.known]:
            self.learn(new)
        tokens = [self.known[chunk] for chunk in chunks]
        if None in tokens:
            return None
        ids = np.frombuffer(b"".join(tokens), "<i4")
        a, b = ids[ids < _OF_B], ids[ids >= _OF_B] - _OF_B
        a_last, b_last, a_linked, b_linked = align(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]))
        links = a[a_linked].astype("<i8") << 32 | b[b_linked]

        # The listing: each group's tokens of a, then those of b; digits in columns, less the empty ones.
        a_until, b_until = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        listing = np.zeros((len(a) + len(b), 8), np.uint8)
        a_rows = np.arange(len(a)) + np.concatenate([[0], b_until])[np.cumsum(a_last) - a_last]
        b_rows = np.arange(len(b)) + a_until[np.cumsum(b_last) - b_last]
        listing[a_rows, :7], listing[b_rows, :7] = self.digits[a], self.digits[b]
        listing[a_rows, 7], listing[b_rows, 7] = np.where(a_last, ord("|"), ord(",")), np.where(b_last, ord(";"), ord(","))
        groups = listing[listing != 0].tobytes()[:-1].decode()
        return len(a), len(b), len(a_until), len(links), groups, links.tobytes()

    def whole(self, text: str | None) -> tuple[int, int, int, int, str, bytes]:
        """n_a, n_b, n_groups, n_links, groups and links of a text, as in `align_tokens`."""
        chunks = self.cut.split(" " + text) if text else []
        parts = [self.part(chunks[at : at + _CHUNKS_AT_ONCE]) for at in range(0, len(chunks), _CHUNKS_AT_ONCE)]
        if not parts or None in parts:
            return 0, 0, 0, 0, "", b""
        *counts, groups, links = zip(*parts)
        return *map(sum, counts), ";".join(groups), b"".join(links)


def align_tokens(docs: DataFrame, byte_bpe_file: str, piece_bpe_file: str) -> DataFrame:
    """Align the tokens of each row of `docs` (doc_id, text).

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, groups and links.
    `groups` lists the ids of each group in order, as `a1,a2|b1;a3|b2,b3`; `links`
    holds a little-endian 64-bit number, a * 2^32 + b, for each linked pair of tokens.
    Null and empty texts, and texts whose bytes a tokenizer changes, have no tokens.
    Each row is aligned by itself, so repeated rows and ids don't matter; other
    columns are ignored.
    """
    ship_library()
    byte_bpe = Path(byte_bpe_file).read_text(encoding="utf-8")
    piece_bpe = Path(piece_bpe_file).read_bytes()
    # A Python worker keeps a broadcast value between its tasks, and with it the chunks seen so far.
    memory = docs.sparkSession.sparkContext.broadcast({})
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "aligner" not in memory.value:
            memory.value["aligner"] = Aligner(byte_bpe, piece_bpe)
        aligner = memory.value["aligner"]
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                *counts, groups, links = zip(*(aligner.whole(text.as_py()) for text in part.column(1)))
                columns = [*(pa.array(c, pa.int64()) for c in counts), pa.array(groups, pa.string()), pa.array(links, pa.binary())]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of all `parts` (pairs, counts) with their added counts."""
    pairs, place = np.unique(np.concatenate([pairs for pairs, _ in parts]), return_inverse=True)
    counts = np.zeros(len(pairs), np.int64)
    np.add.at(counts, place, np.concatenate([n for _, n in parts]))
    return pairs, counts


def link_counts(aligned: DataFrame, buffered_pairs: int = 2_000_000) -> DataFrame:
    """How often `aligned` (links) links each pair of ids: pair, n, and best: whether no pair of the same b id has more."""
    ship_library()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0

        def sent() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c) for c in _merged(parts)], ["pair", "n"])

        for batch in batches:
            for links in batch.column(0):
                pairs, n = np.unique(np.frombuffer(links.as_py(), "<i8"), return_counts=True)
                parts.append((pairs, n))
                size += len(pairs)
                if size > buffered_pairs:
                    parts = [_merged(parts)]
                    size = len(parts[0][0])
                    if 2 * size > buffered_pairs:
                        yield sent()
                        parts, size = [], 0
        if parts:
            yield sent()

    counts = aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    # No b id has more partners than the first tokenizer has ids.
    same_b = Window.partitionBy(F.col("pair").bitwiseAND(2**32 - 1))
    return counts.withColumn("best", F.col("n") == F.max("n").over(same_b))


def with_link_support(aligned: DataFrame, shared_pairs: int = 250_000) -> DataFrame:
    """`aligned` with two more columns, from how often each pair of ids is linked in all its rows.

    n_best counts a row's links that no other partner of their b id is linked more
    often than; count_sum adds up the counts of its links. Few pairs make up most
    links: the at most `shared_pairs` most frequent ones are sent to all tasks,
    links of other pairs are joined. `links` is dropped. Write `aligned` to a table
    first if it is costly.
    """
    ship_library()
    rows = stored(aligned.withColumn("aligned_row", F.monotonically_increasing_id()), "alignments")
    counts = stored(link_counts(rows), "link-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    # No more than total / least pairs can have `least` links or more.
    least = total // shared_pairs + 1
    frequent = counts.filter(F.col("n") >= least).orderBy("pair").toArrow()
    shared = rows.sparkSession.sparkContext.broadcast([frequent[c].to_numpy() for c in ("pair", "n", "best")])

    def support(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counted, best = shared.value
        for batch in batches:
            n_best, count_sum, others = [], [], []
            for links in batch.column(1):
                pairs = np.frombuffer(links.as_py(), "<i8")
                place = np.searchsorted(known, pairs)
                place[place == len(known)] = 0
                found = known[place] == pairs if len(known) else np.zeros(len(pairs), bool)
                n_best.append(int(best[place[found]].sum()))
                count_sum.append(int(counted[place[found]].sum()))
                others.append(pairs[~found])
            ends = np.cumsum([0, *map(len, others)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(others), pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_best, pa.int64()), pa.array(count_sum, pa.int64()), lists],
                ["aligned_row", "n_best", "count_sum", "others"],
            )

    supported = stored(
        rows.select("aligned_row", "links").mapInArrow(support, "aligned_row long, n_best long, count_sum long, others array<long>"),
        "link-support",
    )
    others = (
        supported.select("aligned_row", F.explode("others").alias("pair")).groupBy("aligned_row", "pair").agg(F.count("*").alias("links"))
        .join(counts, "pair")
        .select("aligned_row", F.when(F.col("best"), F.col("links")).otherwise(0).alias("n_best"), (F.col("links") * F.col("n")).alias("count_sum"))
    )
    sums = supported.select("aligned_row", "n_best", "count_sum").union(others).groupBy("aligned_row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
    )
    return rows.drop("links").join(sums, "aligned_row").drop("aligned_row")
