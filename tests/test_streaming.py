"""The feed upsert stream: batch-size independence, late older versions, restart from checkpoint."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from test_storage_safety import SCHEMA, line

from tillroll.streaming.feed import current_fact_lines
from tillroll.streaming.upsert import current_lines, daily_revenue, run_late_cut, run_upsert


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def arrivals(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/line_arrivals.parquet")


def write_parts(arrivals, folder, parts, reverse=False):
    """Split the feed into `parts` files by seq range, written oldest first (or newest first)."""
    bounds = arrivals.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    order = range(parts - 1, -1, -1) if reverse else range(parts)
    for i in order:
        part = arrivals.filter((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp_{i}")
        written = [p for p in os.listdir(f"{folder}/tmp_{i}") if p.endswith(".parquet")][0]
        shutil.copy(f"{folder}/tmp_{i}/{written}", f"{folder}/feed/part_{i:03d}.parquet")


def run(spark, source, pattern="*.parquet", per_trigger=None, work=None):
    work = work or tempfile.mkdtemp(prefix="upsert-", dir="/tmp")
    job = run_upsert(spark, source, f"{work}/tables", f"{work}/checkpoint", pattern,
                     rollups=("monthly_revenue",), max_files_per_trigger=per_trigger)
    return job, work


@pytest.mark.parametrize("parts,reverse", [(1, False), (5, False), (5, True)])
def test_result_independent_of_batches_and_order(spark, arrivals, parts, reverse):
    expected = rows_of(current_fact_lines(arrivals))
    folder = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    os.makedirs(f"{folder}/feed")
    write_parts(arrivals, folder, parts, reverse)
    job, _ = run(spark, f"{folder}/feed", per_trigger=1)
    assert len(job.batches) == parts
    assert rows_of(current_lines(spark, job.versions_path)) == expected
    monthly = {r.invoice_month: r.mrr for r in job.read_rollup(spark, "monthly_revenue").filter("lines > 0").collect()}
    fact = current_fact_lines(arrivals)
    exact = {r[0]: float(r[1]) for r in fact.groupBy("invoice_month").agg(
        F.sum(F.col("line_revenue").cast("decimal(18,4)"))).collect()}
    assert monthly == pytest.approx(exact)


def test_a_closed_day_keeps_its_delivery(spark, tmp_path):
    def delivery(seq, day, invoice, dated, quantity):
        return (seq, dt.datetime(2023, 1, day), 1, *line(InvoiceNo=invoice, InvoiceDate=f"2023-01-{dated:02} 10:00:00", Quantity=quantity))

    # Made-up deliveries. a: replaced within 7 days, by another day's. b: sent again when its day is closed. c: too late.
    feed = [delivery(1, 2, "a", 1, "1"), delivery(2, 8, "a", 3, "2"), delivery(3, 2, "b", 1, "4"), delivery(4, 21, "b", 20, "8"),
            delivery(5, 20, "c", 2, "16"), delivery(6, 8, "d", 7, "1"), delivery(7, 9, "d", 7, "0")]
    schema = f"seq long, arrived_at timestamp_ntz, line_no int, {SCHEMA}"
    for row in feed:
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
    for per_trigger in (None, 2):
        base = tmp_path / str(per_trigger)
        out = run_late_cut(spark, str(tmp_path / "feed"), f"{base}/tables", f"{base}/checkpoint", max_files_per_trigger=per_trigger)
        found = {r["invoice_date"].day: (r["revenue"], r["lines"]) for r in daily_revenue(spark.read.parquet(out)).collect()}
        assert found == {1: (14.0, 1), 3: (7.0, 1), 20: (28.0, 1)}


def test_restart_from_checkpoint_loses_and_repeats_nothing(spark, arrivals):
    expected = rows_of(current_fact_lines(arrivals))
    folder = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    os.makedirs(f"{folder}/feed")
    write_parts(arrivals, folder, 4)
    source = f"{folder}/source"
    os.makedirs(source)
    for i in range(2):
        shutil.copy(f"{folder}/feed/part_{i:03d}.parquet", source)
    job, work = run(spark, source, per_trigger=1)
    assert len(job.batches) == 2
    for i in range(2, 4):
        shutil.copy(f"{folder}/feed/part_{i:03d}.parquet", source)
    job2, _ = run(spark, source, per_trigger=1, work=work)
    assert len(job2.batches) == 2
    assert rows_of(current_lines(spark, job2.versions_path)) == expected
