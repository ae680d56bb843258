"""Keeping line tables current from the delivery feed with Structured Streaming.

`FeedUpsert` reads the feed as a file stream and, for every micro-batch,
merges the batch's newest line versions into a versions table with
`foreachBatch`:

* The versions table holds the current version of every line, whether it
  passes cleaning or not, partitioned by `invoice_month`. Keeping failing
  versions (and their `seq`) means an older redelivery arriving late can never
  resurrect a line; readers take `passes = true` rows as the fact table.
* A batch writes only the months its lines live in, before and after the
  change. It finds them with a scan of the key, `seq` and month columns.
* Rollups (monthly revenue, monthly active customers) are computed again for
  those months; each batch's changed rollup rows are also kept under
  `<rollup>_updates/batch_id=N`.
* The new months become visible only when they are complete, the versions last
  (see `tillroll.sources.month_table`). A batch that stopped before that finds
  the state it started from.

Replaying a batch gives the same tables: versions are compared by `seq`, so
merges are idempotent. The stream's checkpoint records which files were
consumed, so a restart neither loses nor repeats a delivery, and the result does
not depend on how the feed is cut into batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.money import as_double, money_sum
from tillroll.session import cut_lineage
from tillroll.sources.month_table import MonthTable
from tillroll.streaming.feed import FEED_FACT_COLUMNS, LINE_KEY, current_versions, deliveries

VERSIONS_SCHEMA = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoice_timestamp", T.TimestampNTZType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("line_revenue", T.DoubleType()),
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("passes", T.BooleanType()),
    T.StructField("invoice_month", T.DateType()),
])


MONTHLY_REVENUE_SCHEMA = T.StructType([
    T.StructField("invoice_month", T.DateType()),
    T.StructField("mrr", T.DoubleType()),
    T.StructField("lines", T.LongType()),
])
MONTHLY_ACTIVE_SCHEMA = T.StructType([
    T.StructField("invoice_month", T.DateType()),
    T.StructField("active_customers", T.LongType()),
])


def monthly_revenue_rollup(lines: DataFrame) -> DataFrame:
    """Revenue and line count per month of passing lines."""
    return lines.groupBy("invoice_month").agg(
        as_double(money_sum("line_revenue")).alias("mrr"), F.count(F.lit(1)).alias("lines"))


def monthly_active_rollup(lines: DataFrame) -> DataFrame:
    """Exact distinct customers per month of passing lines."""
    return lines.groupBy("invoice_month").agg(F.count_distinct("customer_id").alias("active_customers"))


ROLLUPS: dict[str, tuple[Callable[[DataFrame], DataFrame], T.StructType]] = {
    "monthly_revenue": (monthly_revenue_rollup, MONTHLY_REVENUE_SCHEMA),
    "monthly_active": (monthly_active_rollup, MONTHLY_ACTIVE_SCHEMA),
}


def current_lines(spark: SparkSession, path: str) -> DataFrame:
    """The fact rows kept current by the feed: passing current versions, one per line."""
    return MonthTable(spark, path, VERSIONS_SCHEMA).read().filter("passes").select(*FEED_FACT_COLUMNS)


@dataclass
class FeedUpsert:
    """Merge feed deliveries into a versions table under `target_dir`, with optional rollups."""

    target_dir: str
    rollups: tuple[str, ...] = ()
    batches: list[int] = field(default_factory=list)

    @property
    def versions_path(self) -> str:
        return f"{self.target_dir}/versions"

    def rollup_table(self, spark: SparkSession, name: str) -> MonthTable:
        return MonthTable(spark, f"{self.target_dir}/{name}", ROLLUPS[name][1])

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions = MonthTable(spark, self.versions_path, VERSIONS_SCHEMA)
        latest = current_versions(deliveries(batch))
        known = versions.read().select(*LINE_KEY, F.col("seq").alias("known_seq"))
        news = cut_lineage(latest.join(known, list(LINE_KEY), "left")
                           .filter("known_seq IS NULL OR known_seq < seq")
                           .select(*VERSIONS_SCHEMA.fieldNames()))
        self.batches.append(batch_id)
        if news.isEmpty():  # also a replay of a batch that was published: its rollups are stored already
            return
        staged, months = versions.stage_replacement(news, news.select(*LINE_KEY))
        lines = staged.read().filter("passes")
        for name in self.rollups:
            table = self.rollup_table(spark, name)
            changed = table.stage(ROLLUPS[name][0](lines))
            changed.read().write.mode("overwrite").parquet(f"{table.path}_updates/batch_id={batch_id}")
            changed.publish(months)
        staged.publish(months)

    def read_rollup(self, spark: SparkSession, name: str) -> DataFrame:
        """One row per month with passing lines."""
        return self.rollup_table(spark, name).read()


def feed_stream(spark: SparkSession, source_dir: str, file_pattern: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The delivery feed as a file stream over `source_dir`; the schema comes from its files."""
    schema = spark.read.option("pathGlobFilter", file_pattern).parquet(source_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_upsert(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str,
               file_pattern: str = "*.parquet", rollups: tuple[str, ...] = (),
               max_files_per_trigger: int | None = None) -> FeedUpsert:
    """Process every delivery available now, merging them batch by batch; returns the job."""
    job = FeedUpsert(target_dir, rollups)
    query = (
        feed_stream(spark, source_dir, file_pattern, max_files_per_trigger)
        .writeStream.foreachBatch(job.merge)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return job


# --- daily revenue with a lateness bound ---------------------------------------

def on_time_deliveries(stream: DataFrame, bound_days: int = 7) -> DataFrame:
    """Deliveries that arrived at most `bound_days` after their invoice time; others and unreadable dates are ignored.

    Each delivery is judged by itself, so the stream keeps no state for any day.
    """
    bound = F.make_dt_interval(F.lit(bound_days))
    return deliveries(stream).filter(F.col("arrived_at") <= F.col("invoice_timestamp") + bound).select(
        *LINE_KEY, "seq", "arrived_at", "invoice_timestamp", "line_revenue", "passes")


def run_late_cut(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str,
                 file_pattern: str = "*.parquet", bound_days: int = 7,
                 max_files_per_trigger: int | None = None) -> str:
    """Stream on-time deliveries into `<target_dir>/on_time/batch_id=N`; returns that folder."""
    out = f"{target_dir}/on_time"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    query = (
        on_time_deliveries(feed_stream(spark, source_dir, file_pattern, max_files_per_trigger), bound_days)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return out


def daily_revenue(on_time: DataFrame, bound_days: int = 7) -> DataFrame:
    """Revenue and lines per invoice day from on-time deliveries, passing ones only.

    A delivery is replaced by the line's next one, whatever its day, if that arrives
    at most `bound_days` after the invoice time of the one replaced. After that the
    day is closed, and both count.
    """
    next_arrival = F.lead("arrived_at").over(Window.partitionBy(*LINE_KEY).orderBy("seq"))
    closed = next_arrival > F.col("invoice_timestamp") + F.make_dt_interval(F.lit(bound_days))
    return (
        on_time.withColumn("stands", F.coalesce(closed, F.lit(True)))
        .filter("stands AND passes")
        .groupBy(F.to_date("invoice_timestamp").alias("invoice_date"))
        .agg(as_double(money_sum("line_revenue")).alias("revenue"), F.count(F.lit(1)).alias("lines"))
    )
