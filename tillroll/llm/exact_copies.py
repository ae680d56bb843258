"""Groups of documents whose texts are equal.

Texts are grouped by a 128-bit hash of their content, so only a small row per
document is shuffled. Groups of more than one are then compared byte by byte;
texts that merely share a hash end up in groups of their own.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored

FILTER_BUCKETS = 1_000_000  # bounds what is broadcast; with far more groups than this, all texts are shuffled
NO_ID = {"largest": -(2**63), "smallest": 2**63 - 1}


def folded(text: Column) -> Column:
    """`text` with A-Z in lower case and all else as it is; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def md5_bytes(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_copy_groups(docs: DataFrame, keep: str = "smallest", content_hash: Callable[[Column], Column] = md5_bytes) -> DataFrame:
    """Groups of rows of `docs` (doc_id, text) with equal texts, A-Z counting as a-z.

    Returns for each row doc_id, keep_id, group_size, kept and text_sha256. One row
    of each group is kept, that with the `keep` ("smallest" or "largest") doc_id;
    keep_id is its doc_id. Null texts count as empty, and all empty texts are one
    group. Of rows that repeat a doc_id and a text, one is kept. A null doc_id is
    kept only in a group without any other, where keep_id is null. An empty table
    gives no rows; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), folded(F.col("text")).alias("folded"))
    hashed = texts.withColumn("content", content_hash(F.col("folded")))
    rows = stored(
        hashed.select("doc_id", "content", F.sha2(F.col("folded").cast("binary"), 256).alias("text_sha256"),
                      F.monotonically_increasing_id().alias("row")),
        "content-hashes",
    )
    copies = stored(_groups(rows, keep, "content").filter("group_size > 1"), "copy-groups")

    # Bytes are compared by counting the different texts of each hash. Most texts have no copy
    # and stay where they are: a list of the buckets in which shared hashes lie tells them apart.
    bucket = F.pmod(F.xxhash64("content"), F.lit(FILTER_BUCKETS)).alias("bucket")
    shared = hashed.select("*", bucket).join(F.broadcast(copies.select(bucket).distinct()), "bucket", "left_semi")
    collided = stored(
        shared.select("content", "folded").distinct().groupBy("content").count().filter("count > 1").select("content"), "collisions"
    )
    if collided.isEmpty():
        return _judged(rows, copies, "content")
    apart = stored(
        hashed.join(collided, "content", "left_semi").select(
            "doc_id", "content", "folded", F.sha2(F.col("folded").cast("binary"), 256).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "collided-texts",
    )
    return _judged(rows.join(collided, "content", "left_anti"), copies, "content").union(
        _judged(apart, _groups(apart, keep, "content", "folded"), "content", "folded")
    )


def _groups(rows: DataFrame, keep: str, *keys: str) -> DataFrame:
    """Size, kept doc_id and kept row of each group; combined in each task before the shuffle."""
    order = F.coalesce("doc_id", F.lit(NO_ID[keep]))
    best, best_id = (F.max_by, F.max) if keep == "largest" else (F.min_by, F.min)
    return rows.groupBy(*keys).agg(
        F.count("*").alias("group_size"), best_id("doc_id").alias("keep_id"), best("row", order).alias("keep_row")
    )


def _judged(rows: DataFrame, groups: DataFrame, *keys: str) -> DataFrame:
    """Each row with its group; rows of no listed group are alone."""
    grouped = F.col("group_size").isNotNull()
    return rows.join(groups, list(keys), "left").select(
        "doc_id",
        F.when(grouped, F.col("keep_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )
