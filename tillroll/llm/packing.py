"""Packing tokenised documents into fixed-length training sequences.

Every document becomes its token ids followed by an end token. Documents longer
than a sequence are cut every `sequence_tokens` ids, so cuts are known while a
document is tokenised and ids never have to be stored or shuffled: only one
small row per piece goes on.

The pieces are packed by shortest-pack-first over the length histogram. Lengths
are placed longest first, each into the emptiest kind of sequence that has room.
The planner works on counts: a *pattern* is a list of piece lengths, used by so
many sequences. Its size depends on `sequence_tokens`, not on the number of
documents. Pieces then find their place by their rank among pieces of equal
length.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tillroll.llm.tables import ship_library, stored

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("ids_crc32", T.LongType()),
    T.StructField("doc_tokens", T.LongType()),
])
PACKED = T.StructType([*PIECES, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

# Letters that lower-case to one letter each, then ASCII punctuation but the apostrophe.
_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
_CACHED_CHARS = 64
_CACHED_BYTES = 32 << 20
_ENTRY_BYTES = 150  # of a remembered word, besides its letters and ids


class WordIds(dict):
    """Token ids of text chunks without spaces, as little-endian 32-bit bytes, remembered per word.

    Holds for tokenizers that drop white space, ignore case and never join
    letters with punctuation: the ids of a text are those of its chunks in order.
    """

    def __init__(self, tokenizer):
        super().__init__({"": b""})
        self.tokenizer = tokenizer
        self.room = _CACHED_BYTES

    def __missing__(self, chunk: str) -> bytes:
        word = _WORD.fullmatch(chunk)
        if word and word[2]:
            ids = self[word[1]] + self[word[2]]
        elif word and (lower := chunk.lower()) != chunk:
            ids = self[lower]
        else:
            ids = np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()
        if len(chunk) <= _CACHED_CHARS and self.room > 0:
            self[chunk] = ids
            self.room -= _ENTRY_BYTES + len(chunk) + len(ids)
        return ids

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def token_pieces(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = 4096, end_id: int = 2) -> DataFrame:
    """Tokenise `docs` (doc_id, text) and describe each piece of at most `sequence_tokens` ids."""
    ship_library()
    vocabulary = Path(tokenizer_file).read_text(encoding="utf-8")
    end = np.array([end_id], "<u4").tobytes()
    # A Python worker keeps a broadcast value between its tasks, so later tasks know the words of earlier ones.
    memory = docs.sparkSession.sparkContext.broadcast({})

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        if "words" not in memory.value:
            # What earlier jobs left free in this worker goes back to the machine.
            pa.default_memory_pool().release_unused()
            memory.value["words"] = WordIds(Tokenizer.from_str(vocabulary))
        words = memory.value["words"]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.of(text.as_py() or "") + end
                total = len(ids) // 4
                for start in range(0, total, sequence_tokens):
                    piece = ids[4 * start : 4 * (start + sequence_tokens)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
            columns = list(zip(*rows)) or [()] * len(PIECES)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], PIECES.names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)


def plan_sequences(histogram: dict[int, int], sequence_tokens: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns of piece lengths for a histogram {length: pieces}: [(sequences, lengths), ...].

    Longest lengths first; each piece goes to the sequence with the fewest ids so
    far if it has room there, else to a new one. Sequences with the same lengths
    are handled as one pattern with a count.
    """
    patterns: list[tuple[int, tuple[int, ...]]] = []
    by_fill: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    fills: list[int] = []

    def keep(fill: int, count: int, lengths: tuple[int, ...]) -> None:
        if fill == sequence_tokens:
            patterns.append((count, lengths))
            return
        if not by_fill[fill]:
            heapq.heappush(fills, fill)
        by_fill[fill].append((count, lengths))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if fills and fills[0] + length <= sequence_tokens:
                fill = fills[0]
                count, lengths = by_fill[fill].pop()
                if not by_fill[fill]:
                    heapq.heappop(fills)
                taken = min(count, left)
                if count > taken:
                    keep(fill, count - taken, lengths)
                keep(fill + length, taken, (*lengths, length))
            else:
                taken = left
                keep(length, taken, (length,))
            left -= taken
    return patterns + [pattern for fill in fills for pattern in by_fill[fill]]


def _slots(patterns: list[tuple[int, tuple[int, ...]]]) -> tuple[np.ndarray, ...]:
    """For each place in a pattern: piece length, first rank it takes, first sequence, offset; sorted."""
    taken: Counter = Counter()
    rows, sequence = [], 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    return tuple(np.array(c, np.int64) for c in zip(*sorted(rows)))


def pack_documents(
    docs: DataFrame, tokenizer_file: str, sequence_tokens: int = 4096, end_id: int = 2, rank_block: int = 200_000
) -> DataFrame:
    """Pack `docs` (doc_id, text) into sequences of at most `sequence_tokens` ids; one row per piece.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset.
    Null and empty texts hold only the end token. Repeated rows and repeated or
    null ids are packed like any other document; other columns are ignored. An
    empty table gives no rows. Pieces of one length are ranked in blocks of
    about `rank_block` rows, so a very common length is shared among tasks.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, sequence_tokens, end_id), "token-pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if not histogram:
        return pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    lengths, firsts, sequences, offsets = _slots(plan_sequences(histogram, sequence_tokens))

    # Blocks of a length: its rows hashed over as many blocks as its count asks for.
    blocks = pieces.sparkSession.createDataFrame(
        [(length, 1 + count // rank_block) for length, count in histogram.items()], "length long, n_blocks long"
    )
    blocked = pieces.join(F.broadcast(blocks), "length").withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.col("n_blocks"))
    )
    before, block_start = Counter(), {}
    for r in blocked.groupBy("length", "block").count().orderBy("length", "block").collect():
        block_start[r["length"], r["block"]] = before[r["length"]]
        before[r["length"]] += r["count"]
    in_block = Window.partitionBy("length", "block").orderBy("doc_id", "start", "ids_crc32")
    ranked = blocked.withColumn("rank", F.row_number().over(in_block) - 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = int(firsts.max()) + 1
        keys = lengths * span + firsts
        for batch in batches:
            *own, block, rank = (c.to_numpy(zero_copy_only=False) for c in batch.columns[1:])
            length = own[1]
            rank = rank + np.array([block_start[k] for k in zip(length.tolist(), block.tolist())], np.int64)
            slot = np.searchsorted(keys, length * span + np.minimum(rank, span - 1), "right") - 1
            placed = [pa.array(sequences[slot] + rank - firsts[slot]), pa.array(offsets[slot])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *placed], PACKED.names)

    return ranked.select(*PIECES.names, "block", F.col("rank").cast("long")).mapInArrow(place, PACKED)
