"""Parquet storage for the raw lineage table, the fact table and quarantine.

The fact table is partitioned by `invoice_month`, so month filters prune whole
folders. Before the write, rows are rebalanced by month: adaptive execution
sizes the write tasks, splitting a large month over several tasks and merging
small months, so each task writes few, reasonably sized files and no task
holds a whole busy month.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleaning import REJECT_REASONS
from tillroll.schema import FACT_COLUMNS, FACT_SCHEMA

log = logging.getLogger(__name__)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a write to `path` was committed: a stopped write leaves files, but no marker."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def write_raw_table(raw: DataFrame, path: str) -> DataFrame:
    """Store every raw row and column unchanged, replacing earlier content; return it read back."""
    raw.write.mode("overwrite").parquet(path)
    return raw.sparkSession.read.parquet(path)


def write_fact_table(fct: DataFrame, path: str) -> DataFrame:
    """Replace the fact table with `fct`, one folder per month; return it read back.

    The overwrite is static, whatever the session's default, so months absent
    from the new input disappear.
    """
    (
        fct.select(*FACT_COLUMNS)
        .hint("rebalance", "invoice_month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("invoice_month")
        .parquet(path)
    )
    return scan_fact(fct.sparkSession, path)


def scan_fact(spark: SparkSession, path: str, months: tuple | list | None = None) -> DataFrame:
    """Read the fact table back in fact column order and types; `months` prunes partitions."""
    fct = spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)
    if months:
        fct = fct.filter(F.col("invoice_month").isin(list(months)))
    return fct


def stored_rows(spark: SparkSession, path: str) -> int:
    """Rows of a stored Parquet table, read from the file footers rather than the data."""
    return spark.read.parquet(path).count()


def fact_month_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Lines, distinct invoices and bytes on disk of each stored month, to spot months that need more files."""
    stored = spark.read.schema(FACT_SCHEMA).parquet(path)
    # A file holds lines of one month only, so its size counts once there.
    files = (stored.select("invoice_month", F.col("_metadata.file_path").alias("file"),
                           F.col("_metadata.file_size").alias("size"))
             .groupBy("invoice_month", "file").agg(F.count(F.lit(1)).alias("lines"), F.max("size").alias("size"))
             .groupBy("invoice_month").agg(F.sum("lines").alias("lines"), F.sum("size").alias("bytes")))
    invoices = stored.groupBy("invoice_month").agg(F.count_distinct("invoice_no").alias("invoices"))
    return files.join(invoices, "invoice_month").select("invoice_month", "lines", "invoices", "bytes")


def write_quarantine(rejected: DataFrame, path: str) -> DataFrame:
    """Store rejected lines and log how many broke each rule; return the table read back."""
    rejected.write.mode("overwrite").parquet(path)
    stored = rejected.sparkSession.read.parquet(path)
    counts = {r["reason"]: r["lines"] for r in stored.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))
              .collect()}
    log.info("rejected lines by reason: %s", {r: counts.get(r, 0) for r in REJECT_REASONS})
    return stored


def preview(relation: DataFrame, n: int = 5) -> DataFrame:
    """A quick look: `n` rows of a table or view, all columns, in no particular order."""
    return relation.limit(n)
