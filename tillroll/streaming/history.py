"""Batch views of the delivery feed: as-of cutoffs, restatements, feed quality.

All of them order a line's deliveries by `seq` with a window partitioned by
the line key; a line has a handful of deliveries, so no partition is large.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.money import as_double, money_sum
from tillroll.operators.cleaning import clean_parsed, clean_transactions, parse_lines
from tillroll.schema import FACT_COLUMNS, FACT_SCHEMA
from tillroll.session import cut_lineage, store
from tillroll.sources.month_table import MonthTable
from tillroll.streaming.feed import LINE_KEY, current_versions, deliveries

RAW_VALUES = ("InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID",
              "Country")
MERGED_COLUMNS = ("invoice_no", "line_no", *FACT_COLUMNS[1:])
MERGED_SCHEMA = T.StructType([FACT_SCHEMA.fields[0], T.StructField("line_no", T.IntegerType()), *FACT_SCHEMA.fields[1:]])
FILE_FACT_SCHEMA = T.StructType([*FACT_SCHEMA.fields, T.StructField("source_file", T.StringType())])


def export_fact_with_line_no(raw: DataFrame) -> DataFrame:
    """Clean export lines in the merged layout; export lines carry no line number."""
    return clean_transactions(raw).withColumn("line_no", F.lit(None).cast("int")).select(*MERGED_COLUMNS)


def merge_arrivals(fact_path: str, arrivals: DataFrame, cutoff: dt.datetime,
                   since: dt.datetime | None = None) -> DataFrame:
    """Upsert feed lines delivered before `cutoff` into the fact table stored at `fact_path`.

    The current version of each line among those deliveries replaces any earlier
    row of that line, or removes it when the version fails cleaning; export
    lines (no line number) are never touched. Only months holding such lines are
    written again. Running again with the same cutoff leaves the table unchanged.
    A daily run passes the cutoff of the run before as `since`, and then reads
    only the deliveries between the two: a later delivery always has a newer version.
    """
    table = merged_table(arrivals.sparkSession, fact_path)
    new = F.col("arrived_at") < F.lit(cutoff)
    if since is not None:
        new = new & (F.col("arrived_at") >= F.lit(since))
    versions = cut_lineage(current_versions(deliveries(arrivals.filter(new))))
    table.replace_rows(versions.filter("passes").select(*MERGED_COLUMNS), versions.select(*LINE_KEY))
    return table.read()


def merged_table(spark: SparkSession, fact_path: str) -> MonthTable:
    """Export and feed lines in one table; only feed lines have a `line_no`."""
    return MonthTable(spark, fact_path, MERGED_SCHEMA)


def store_export_fact(raw: DataFrame, fact_path: str, replace: bool = False) -> None:
    """Store the export's clean lines in the merged layout unless a table is already there."""
    table = merged_table(raw.sparkSession, fact_path)
    if replace or not table.exists():
        table.replace_all(export_fact_with_line_no(raw))


def load_export_files(raw: DataFrame, fact_path: str) -> DataFrame:
    """Load whole export files into the fact table at `fact_path`, which keeps each line's `source_file`.

    A file that was loaded before is replaced, also when none of its lines pass
    cleaning now; files that are not in `raw` keep their lines. Only months that
    lose or gain lines are written again, and loading a file twice changes nothing.
    """
    table = MonthTable(raw.sparkSession, fact_path, FILE_FACT_SCHEMA)
    # Stored, so that Spark knows how few names there are and joins the table without shuffling it.
    files = store(raw.select("source_file").distinct())
    table.replace_rows(clean_parsed(parse_lines(raw), "source_file"), files)
    return table.read()


def monthly_revenue_as_of_close(arrivals: DataFrame) -> DataFrame:
    """Each month's revenue known at month close, its final revenue, and the restatement.

    A delivery is a line's version at the close of its own invoice month when it
    arrived before the first day of the next month and the line's next delivery
    (by `seq`) did not. Final revenue uses every line's last delivery.
    """
    d = deliveries(arrivals)
    by_line = Window.partitionBy(*LINE_KEY).orderBy("seq")
    next_arrival = F.lead("arrived_at").over(by_line)
    close = F.date_add(F.col("invoice_month"), 1).cast("timestamp_ntz")
    # A version that fails cleaning still supersedes earlier ones: compute flags before filtering.
    flagged = d.select(
        "invoice_month", "line_revenue", "passes",
        ((F.col("arrived_at") < close) & (next_arrival.isNull() | (next_arrival >= close))).alias("at_close"),
        next_arrival.isNull().alias("final"),
    ).filter("passes")
    monthly = flagged.groupBy("invoice_month").agg(
        F.coalesce(money_sum(F.when(F.col("at_close"), F.col("line_revenue"))), F.lit(0)).alias("__close"),
        F.coalesce(money_sum(F.when(F.col("final"), F.col("line_revenue"))), F.lit(0)).alias("__final"),
        F.max(F.col("at_close") | F.col("final")).alias("__any"),
    )
    return monthly.filter("__any").select(
        "invoice_month",
        as_double("__close").alias("revenue_at_close"),
        as_double("__final").alias("revenue_final"),
        as_double(F.col("__final") - F.col("__close")).alias("restatement"),
    )


def feed_quality_daily(arrivals: DataFrame, late_days: int = 7) -> DataFrame:
    """Per arrival day: deliveries, repeats of a line, repeats that changed a value, late deliveries.

    A repeat is a delivery whose line was delivered before (by `seq`); it changed
    when any of the eight raw values differs from the previous delivery, nulls
    comparing equal. A delivery is late when it arrived more than `late_days`
    after its parsed invoice time.
    """
    parsed = parse_lines(arrivals)
    by_line = Window.partitionBy("_invoice_no", "line_no").orderBy("seq")
    changed = F.lit(False)
    for c in RAW_VALUES:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(by_line))
    repeat = F.lag("seq").over(by_line).isNotNull()
    late = F.col("arrived_at") > F.col("_invoice_timestamp") + F.make_dt_interval(F.lit(late_days))
    flagged = parsed.select(
        "arrived_at", repeat.alias("repeat"), (repeat & changed).alias("changed"),
        F.coalesce(late, F.lit(False)).alias("late"),
    )
    return flagged.groupBy(F.to_date("arrived_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if("repeat").alias("repeats"),
        F.count_if("changed").alias("changed"),
        F.count_if("late").alias("late"),
    )


def combined_fact_table(retail_raw: DataFrame, workbook_raw: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Clean lines of all three sources tagged with their source; the feed's current versions only."""
    return (
        clean_transactions(retail_raw).withColumn("source", F.lit("retail_lines"))
        .unionByName(clean_transactions(workbook_raw).withColumn("source", F.lit("workbook_lines")))
        .unionByName(current_versions(deliveries(arrivals)).filter("passes")
                     .select(*FACT_COLUMNS).withColumn("source", F.lit("line_arrivals")))
    )


