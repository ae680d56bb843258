"""Changes to stored months that stop on the way, and views over tables that are loaded again."""

import datetime as dt
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tillroll.operators.baskets import cancelled_purchases
from tillroll.operators.cleaning import clean_transactions
from tillroll.plans.views import register_metric_views
from tillroll.sources.warehouse import fact_month_sizes
from tillroll.streaming.history import load_export_files
from test_storage_safety import SCHEMA, line

FEED_SCHEMA = f"seq long, arrived_at timestamp_ntz, line_no int, {SCHEMA}"


def feed(spark, *versions):
    """Deliveries of (seq, line values)."""
    return spark.createDataFrame([(seq, dt.datetime(2023, 3, 1), 1, *line(**values)) for seq, values in versions],
                                 FEED_SCHEMA)


def months(df):
    return sorted((r["invoice_no"], r["invoice_month"].month) for r in df.collect())


def test_file_sent_again_replaces_its_lines(spark, tmp_path):
    def export(*rows):
        return spark.createDataFrame([(*line(**v), f) for f, v in rows], f"{SCHEMA}, source_file string")

    path = str(tmp_path)
    load_export_files(export(("a", {}), ("a", {}), ("b", {"InvoiceNo": "2"})), path)
    assert months(load_export_files(export(("b", {"InvoiceNo": "3"})), path)) == [("1", 1), ("1", 1), ("3", 1)]
    # No line of the new version passes cleaning.
    assert months(load_export_files(export(("a", {"CustomerID": None})), path)) == [("3", 1)]


def test_delivered_lines_are_written_only_to_the_table(spark, tmp_path):
    def checkpoints():
        return set(Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*"))

    before = checkpoints()
    raw = spark.createDataFrame([(*line(), "a"), (*line(InvoiceDate="2023-02-01 08:00:00"), "b")], f"{SCHEMA}, source_file string")
    for _ in range(2):
        assert months(load_export_files(raw, str(tmp_path))) == [("1", 1), ("1", 2)]
    assert checkpoints() == before


def test_dates_in_listed_formats(spark):
    raw = spark.createDataFrame([line(InvoiceDate=d) for d in (
        "03/04/2023 09:05", "26/03/2023 01:30", "31/02/2023 09:05", "2023-01-05 10:00:00", None)], SCHEMA)
    found = clean_transactions(raw, date_formats=["dd/MM/yyyy HH:mm"]).collect()
    assert sorted(r["invoice_timestamp"] for r in found) == [dt.datetime(2023, 3, 26, 1, 30), dt.datetime(2023, 4, 3, 9, 5)]


def test_cancellation_finds_the_latest_purchase_up_to_then(spark):
    raw = spark.createDataFrame([
        line(), line(InvoiceDate="2023-01-07 10:00:00"), line(InvoiceDate="2023-01-09 10:00:00"),
        line(InvoiceNo="C8", Quantity="-1", InvoiceDate="2023-01-07 10:00:00"),
        line(InvoiceNo="c9", Quantity="-1.5", InvoiceDate="2023-01-08 09:00:00"),
        line(InvoiceNo="C7", Quantity="-1", InvoiceDate="2023-01-01 09:00:00")], SCHEMA)
    found = {r["invoice_no"]: (r["quantity"], r["purchased_at"], r["days_between"]) for r in cancelled_purchases(raw).collect()}
    bought = dt.datetime(2023, 1, 7, 10)
    assert found == {"C8": (-1.0, bought, 0), "c9": (-1.5, bought, 1), "C7": (-1.0, None, None)}
