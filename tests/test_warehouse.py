"""Storage steps: replacing tables, skipping existing loads, views over the fact, idempotent merges."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck_for
from tillroll.operators.cleaning import clean_transactions
from tillroll.plans.requests import report_tables_per_request, write_per_request
from tillroll.plans.views import list_relations, register_metric_views
from tillroll.sources.warehouse import preview, scan_fact, write_fact_table, write_raw_table
from tillroll.streaming import feed_sql
from tillroll.streaming.history import merge_arrivals, merged_table, store_export_fact


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/retail_lines.parquet")


def test_fact_overwrite_drops_stale_months(spark, raw):
    path = f"{tempfile.mkdtemp(prefix='wh-', dir='/tmp')}/fct"
    fct = clean_transactions(raw)
    write_fact_table(fct, path)
    later = fct.filter(F.col("invoice_month") >= dt.date(2023, 1, 1))
    stored = write_fact_table(later, path)
    assert rows(stored) == rows(later)
    months = sorted(p for p in os.listdir(path) if p.startswith("invoice_month="))
    assert months and all(m >= "invoice_month=2023-01-01" for m in months)
    assert scan_fact(spark, path).columns == fct.columns


def test_chosen_months_and_preview(spark, raw, tmp_path):
    fct = write_fact_table(clean_transactions(raw), f"{tmp_path}/fct")
    months = [dt.date(2023, 1, 31), dt.date(2023, 3, 31)]
    chosen = scan_fact(spark, f"{tmp_path}/fct", months)
    assert rows(chosen) == [r for r in rows(fct) if r[fct.columns.index("invoice_month")] in months] != []
    assert "PartitionFilters: [invoice_month" in chosen._jdf.queryExecution().toString()
    some = preview(fct, 7)
    assert some.columns == fct.columns and some.count() == 7 and set(rows(some)) <= set(rows(fct))
    assert preview(chosen.filter("false")).count() == 0


def test_raw_table_is_replaced_and_unchanged(spark, raw):
    path = f"{tempfile.mkdtemp(prefix='wh-', dir='/tmp')}/raw"
    write_raw_table(raw.limit(10), path)
    stored = write_raw_table(raw, path)
    assert stored.columns == raw.columns
    assert rows(stored) == rows(raw)


def test_merge_rerun_is_idempotent_and_later_cutoff_catches_up(spark, sf_dir):
    raw = spark.read.parquet(f"{sf_dir}/retail_lines.parquet")
    arrivals = spark.read.parquet(f"{sf_dir}/line_arrivals.parquet")
    path = f"{tempfile.mkdtemp(prefix='merge-', dir='/tmp')}/fct"
    store_export_fact(raw, path)
    early = dt.datetime(2022, 6, 1)
    first = rows(merge_arrivals(path, arrivals, early))
    assert rows(merge_arrivals(path, arrivals, early)) == first
    merged = merge_arrivals(path, arrivals, dt.datetime(2023, 6, 1), since=early)
    assert_same(merged, duck_for(sf_dir), feed_sql.MERGED_FACT_AS_OF_CUTOFF_SQL)
    export = rows(clean_transactions(raw))
    stored_export = rows(merged_table(spark, path).read().filter("line_no IS NULL").drop("line_no"))
    assert stored_export == export


def test_per_request_rerun_replaces_only_those_requests(spark, sf_dir):
    fct = clean_transactions(spark.read.parquet(f"{sf_dir}/retail_lines.parquet"))
    requests = spark.read.parquet(f"{sf_dir}/report_requests.parquet")
    path = f"{tempfile.mkdtemp(prefix='req-', dir='/tmp')}/report"
    full = write_per_request(report_tables_per_request(requests, fct), path, partition_by="request_id")
    before = rows(full)
    some = requests.filter(F.col("request_id") <= 3)
    after = write_per_request(report_tables_per_request(some, fct), path, partition_by="request_id")
    assert rows(after) == before
    assert {r.request_id for r in after.select("request_id").distinct().collect()} == {
        r.request_id for r in requests.select("request_id").collect()}
