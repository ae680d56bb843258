"""Finding passages of test questions and answers in documents.

Text and benchmark items are normalised alike: ASCII letters in lower case, all
other ASCII characters but digits as spaces. A document word is *hit* when it
lies in a run of `window_words` consecutive words that also occurs in an item;
an item with fewer words counts as one such run.

One Aho-Corasick automaton holds an anchor for every stretch of item words: any
window of 2k - 1 words holds a whole aligned block of k words, so anchoring each
k-th block finds every window while the automaton stays as small as the
benchmark text. A text is scanned once; around each anchor the match is extended
word by word in both directions. Normalisation keeps byte positions, so hits are
reported as positions in the original text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.tables import free_name, ship_library

CONTAMINATION = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("item_ids", T.ArrayType(T.LongType())),
    T.StructField("passages", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()),
    ]))),
])

# Normalised byte for each byte: word characters are digits, letters and everything outside ASCII.
FOLD = bytes(b if b >= 128 or chr(b).isalnum() and b < 128 else 32 for b in range(256)).lower()
_WORD = re.compile(rb"[^ ]+")


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


class PassageFinder:
    """Benchmark items [(item_id, text), ...] ready for scanning texts."""

    def __init__(self, items: list[tuple[int | None, str | None]], window_words: int):
        self.window = window_words
        self.items = [(item_id, words) for item_id, text in items if (words := normal_words(text))]
        anchor = (window_words + 1) // 2
        self.automaton = ahocorasick.Automaton()
        for index, (_, words) in enumerate(self.items):
            size = anchor if len(words) >= window_words else len(words)
            for at in range(0, len(words) - size + 1, size):
                key = b" %b " % b" ".join(words[at : at + size])
                # Anchors are keyed as text with one character for each byte.
                places = self.automaton.get(key.decode("latin-1"), None)
                if places is None:
                    self.automaton.add_word(key.decode("latin-1"), (size, places := []))
                else:
                    places = places[1]
                places.append((index, at))
        if self.items:
            self.automaton.make_automaton()

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Hit word ranges [start, end), possibly overlapping, and the indexes of the items found."""
        ranges: list[tuple[int, int]] = []
        found: set[int] = set()
        if not self.items or not words:
            return ranges, found
        ends: list[int] = []
        reached: dict[tuple[int, int], int] = {}  # by item and shift against the text: end of the last match
        for end, (size, places) in self.automaton.iter((b" %b " % b" ".join(words)).decode("latin-1")):
            if not ends:
                ends = list(accumulate(len(word) + 1 for word in words))
            first = bisect_right(ends, end - 1) - size + 1
            for index, at in places:
                if reached.get((index, first - at), -1) >= first + size:
                    continue
                item = self.items[index][1]
                low, high = 0, size
                while low < min(first, at) and words[first - low - 1] == item[at - low - 1]:
                    low += 1
                while first + high < len(words) and at + high < len(item) and words[first + high] == item[at + high]:
                    high += 1
                reached[index, first - at] = first + high
                if low + high >= min(self.window, len(item)):
                    ranges.append((first - low, first + high))
                    found.add(index)
        return ranges, found


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _positions(text: str, ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Word ranges as character positions in `text`."""
    data = text.encode()
    spans = [m.span() for m in _WORD.finditer(data.translate(FOLD))]
    out, at, chars = [], 0, 0
    for start, end in ranges:
        place = []
        for byte in (spans[start][0], spans[end - 1][1]):
            chars += len(data[at:byte].decode())
            at = byte
            place.append(chars)
        out.append({"start": place[0], "end": place[1]})
    return out


def _benchmark_parts(benchmark: DataFrame, part_chars: int) -> list:
    """The benchmark as broadcast lists of items, each of about `part_chars` characters."""
    context, parts, part, size = benchmark.sparkSession.sparkContext, [], [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        part.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= part_chars:
            parts.append(context.broadcast(part))
            part, size = [], 0
    return [*parts, context.broadcast(part)] if part or not parts else parts


def _search(parts: list, window_words: int) -> Callable[[], Callable]:
    """For each task, a function that gives the word counts, hit word ranges and found item ids of texts."""

    def start() -> Callable[[pa.Array], tuple[list[int], list[list[tuple[int, int]]], list[set]]]:
        finder = PassageFinder(parts[0].value, window_words) if len(parts) == 1 else None

        def find(texts: pa.Array) -> tuple[list[int], list[list[tuple[int, int]]], list[set]]:
            hits: list[tuple[list, set]] = [([], set()) for _ in texts]
            counts = [0] * len(texts)
            for part in parts:
                current = finder or PassageFinder(part.value, window_words)
                for row, text in enumerate(texts):
                    words = normal_words(text.as_py())
                    counts[row] = len(words)
                    ranges, found = current.scan(words)
                    hits[row][0].extend(ranges)
                    hits[row][1].update(current.items[i][0] for i in found)
            return counts, [merged(r) for r, _ in hits], [ids for _, ids in hits]

        return find

    return start


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, part_chars: int = 64_000_000
) -> DataFrame:
    """Benchmark text in each row of `docs` (doc_id, text), given `benchmark` (item_id, text).

    Returns doc_id, n_words, n_hit, item_ids (ascending, of the items found) and
    passages (character ranges of the hit words). One narrow pass over `docs`.
    Null and empty texts have no words; repeated rows are judged alike; items
    without words match nothing; an item without an id hits words but is not
    listed; other columns are ignored. A benchmark above `part_chars` characters
    is searched in parts, one automaton in memory at a time.
    """
    ship_library()
    search = _search(_benchmark_parts(benchmark, part_chars), window_words)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = search()
        for batch in batches:
            texts = batch.column(1)
            counts, ranges, ids = find(texts)
            columns = [
                batch.column(0),
                counts,
                [sum(end - start for start, end in r) for r in ranges],
                [sorted(i for i in found if i is not None) for found in ids],
                [_positions(text.as_py(), r) if r else [] for text, r in zip(texts, ranges)],
            ]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()),
                     pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types)], CONTAMINATION.names
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, CONTAMINATION)


def is_contaminated(n_hit: str = "n_hit", n_words: str = "n_words", percent: int = 5) -> F.Column:
    """Whether at least `percent` % of a document's words are benchmark text."""
    return (F.col(n_hit) > 0) & (F.col(n_hit) * 100 >= F.col(n_words) * percent)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, percent: int = 5, part_chars: int = 64_000_000
) -> DataFrame:
    """Rows of `docs` whose own text is not contaminated, columns unchanged. Ids play no part."""
    ship_library()
    search = _search(_benchmark_parts(benchmark, part_chars), window_words)

    @F.arrow_udf("n_words long, n_hit long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find = search()
        for texts in batches:
            words, ranges, _ = find(texts)
            hit = [sum(end - start for start, end in r) for r in ranges]
            yield pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(hit, pa.int64())], ["n_words", "n_hit"])

    found = free_name(docs, "found")
    counted = docs.withColumn(found, count("text"))
    return counted.filter(~is_contaminated(f"{found}.n_hit", f"{found}.n_words", percent)).drop(found)
