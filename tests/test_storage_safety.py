"""Tables that are skipped, emptied or built from odd lines."""

import datetime as dt

import pytest

from tillroll.operators.cleaning import clean_transactions, rejected_lines
from tillroll.operators.revenue import mrr_monthly
from tillroll.streaming.feed import current_fact_lines
from tillroll.streaming.history import merge_arrivals, store_export_fact

COLUMNS = ("InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country")
SCHEMA = ", ".join(f"{c} string" for c in COLUMNS)


def line(**values):
    whole = dict(zip(COLUMNS, ("1", "A", "cup", "2", "2023-01-05 10:00:00", "3.5", "17", "France")))
    return tuple({**whole, **values}[c] for c in COLUMNS)


def test_number_beyond_int_fails_instead_of_dropping_the_sale(spark):
    raw = spark.createDataFrame([line(CustomerID="3000000000")], SCHEMA)
    assert rejected_lines(raw).count() == 0
    with pytest.raises(Exception, match="OVERFLOW"):
        clean_transactions(raw).collect()


def test_large_line_is_summed(spark):
    raw = spark.createDataFrame([line(Quantity="2000000000", UnitPrice="1000000")], SCHEMA)
    assert mrr_monthly(clean_transactions(raw)).first()["mrr"] == 2e15


def test_correction_that_empties_a_month(spark, tmp_path):
    path = str(tmp_path / "fact")
    store_export_fact(spark.createDataFrame([line(InvoiceDate="2023-05-01 09:00:00")], SCHEMA), path)
    at = dt.datetime(2023, 3, 1)
    feed = [(n, at + dt.timedelta(days=n), 1, *line(InvoiceNo="9", InvoiceDate=day))
            for n, day in ((1, "2023-01-05 10:00:00"), (2, "2023-02-05 10:00:00"))]
    arrivals = spark.createDataFrame(feed, f"seq long, arrived_at timestamp_ntz, line_no int, {SCHEMA}")
    for days in (2, 3, 3):
        merged = merge_arrivals(path, arrivals, at + dt.timedelta(days=days))
    months = sorted(r["invoice_month"].month for r in merged.collect())
    assert months == [2, 5]


def test_a_rejected_delivery_beyond_int_does_not_stop_the_feed(spark):
    at = dt.datetime(2023, 3, 1)
    # Made-up deliveries: a cancellation and an anonymous line with numbers beyond 32 bits, and a good line.
    feed = [(1, at, 1, *line(InvoiceNo="C1", Quantity="-3000000000")), (2, at, 1, *line(Quantity="0", CustomerID="3000000000")),
            (3, at, 1, *line(InvoiceNo="3"))]
    schema = f"seq long, arrived_at timestamp_ntz, line_no int, {SCHEMA}"
    assert [r["invoice_no"] for r in current_fact_lines(spark.createDataFrame(feed, schema)).collect()] == ["3"]
    with pytest.raises(Exception, match="OVERFLOW"):
        current_fact_lines(spark.createDataFrame([(4, at, 1, *line(CustomerID="3000000000"))], schema)).collect()
