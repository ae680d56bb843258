"""Drawing documents that resemble a target collection, by importance resampling.

A text's features are its runs of consecutive words, hashed into buckets. Each
bucket has a gain: how much more often its features occur in the target than in
the documents, on a log scale. A document's weight is the sum of its features'
gains. Adding Gumbel noise to the weights and taking the highest scores draws
documents without replacement, with odds that follow their weights (Xie et al.,
2023). The noise is a hash of the doc_id, so a draw can be repeated.

Separators are collapsed to single spaces, so that one regular expression with
overlapping matches gives each run as a piece of the text, ready for hashing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.contamination import normal_words
from tillroll.llm.tables import ship_library, stored

SCANNED = "doc_id long, n_words long, n_features long, buckets binary"


def feature_buckets(run_words: int, buckets: int) -> Callable[[list[bytes]], np.ndarray]:
    """A function from words to the buckets of all runs of 1 to `run_words` of them."""
    runs = [regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % more) for more in range(run_words)]

    def scan(words: list[bytes]) -> np.ndarray:
        text = b" ".join(words)
        hashes = (crc32(match[0]) for run in runs for match in run.finditer(text, overlapped=True))
        return np.fromiter(hashes, np.uint32) % np.uint32(buckets)

    return scan


def scan_features(docs: DataFrame, run_words: int, buckets: int) -> DataFrame:
    """Words, features and the features' buckets (packed unsigned integers) of each row of `docs` (doc_id, text)."""
    ship_library()
    width = np.min_scalar_type(buckets - 1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets_of = feature_buckets(run_words, buckets)
        for batch in batches:
            n_words, n_features, packed = [], [], []
            for text in batch.column(1):
                words = normal_words(text.as_py())
                found = buckets_of(words)
                n_words.append(len(words))
                n_features.append(len(found))
                packed.append(found.astype(width).tobytes())
            columns = [pa.array(n_words, pa.int64()), pa.array(n_features, pa.int64()), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "n_features", "buckets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, SCANNED)


def bucket_counts(scanned: DataFrame, buckets: int) -> np.ndarray:
    """How many features of `scanned` each bucket holds. Each task sends one row per bucket at most."""
    width = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                total += np.bincount(np.frombuffer(packed.as_py(), width), minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in scanned.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of target share over source share of each bucket, each count raised by one."""
    s_total, t_total, buckets = int(source.sum()), int(target.sum()), len(source)
    ratios = [
        (t + 1) * (s_total + buckets) / ((s + 1) * (t_total + buckets)) for s, t in zip(source.tolist(), target.tolist())
    ]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends on `seed` and the id alone; a null id counts as empty text."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 2.0**32)))


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    run_words: int = 2,
    buckets: int = 10_000,
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Draw `percent` % of the `docs` (doc_id, text) with at least `min_words` words so that they resemble `target` (text).

    Returns for each row doc_id, n_words, n_features, weight, score and rank: 1 for
    the first drawn, null if not drawn. Equal scores go to the smaller doc_id, a
    null one first. Null and empty texts have no features and weight 0. Repeated
    rows are drawn one by one. An empty target favours no document but short ones;
    an empty table gives no rows; other columns are ignored.
    """
    scanned = stored(scan_features(docs, run_words, buckets), "features")
    wanted = scan_features(target.select(F.lit(None).alias("doc_id"), "text"), run_words, buckets)
    gains = bucket_gains(bucket_counts(scanned, buckets), bucket_counts(wanted, buckets))
    width = np.min_scalar_type(buckets - 1)

    @F.arrow_udf("long")
    def weight(packed: pa.Array) -> pa.Array:
        return pa.array([int(gains[np.frombuffer(one.as_py(), width)].sum()) for one in packed], pa.int64())

    weighted = scanned.withColumn("weight", weight("buckets")).drop("buckets")
    scored = weighted.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))

    # A global sort, numbered within each of its partitions; then shifted by the rows of earlier partitions.
    can_be_drawn = F.col("n_words") >= min_words
    ordered = scored.orderBy(can_be_drawn.desc(), F.col("score").desc(), F.col("doc_id").asc())
    placed = stored(ordered.withColumn("place", F.monotonically_increasing_id()), "draw-order").withColumn(
        "part", F.shiftright("place", 33)
    )
    parts = placed.groupBy("part").agg(F.count("*").alias("n"), F.count_if(can_be_drawn).alias("n_open"))
    every = Window.orderBy("part")
    before = parts.select(
        "part",
        (F.sum("n").over(every) - F.col("n")).alias("before"),
        F.floor(F.sum("n_open").over(Window.partitionBy()) * percent / 100).alias("drawn"),
    )
    rank = F.col("before") + F.col("place").bitwiseAND(2**33 - 1) + 1
    return placed.join(F.broadcast(before), "part").select(
        "doc_id", "n_words", "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank")
    )
