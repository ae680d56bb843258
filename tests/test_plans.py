"""Physical plans: cleaning is shuffle-free, and filters and projections reach the Parquet scan."""

import datetime as dt
import re

import pytest

from tillroll.operators import cleaning, revenue
from tillroll.operators.filters import ReportFilter, filtered_lines
from tillroll.plans.requests import report_tables_per_request
from tillroll.session import run_dir
from tillroll.sources.warehouse import scan_fact, write_fact_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored_fact(spark, sf_dir):
    path = f"{run_dir(spark, 'plan-test')}/fct"
    write_fact_table(cleaning.clean_transactions(spark.read.parquet(f"{sf_dir}/retail_lines.parquet")), path)
    return path


def test_cleaning_has_no_shuffle(spark, sf_dir):
    raw = spark.read.parquet(f"{sf_dir}/retail_lines.parquet")
    assert "Exchange" not in plan(cleaning.clean_transactions(raw))


def test_month_filter_prunes_partitions(spark, stored_fact):
    flt = ReportFilter(dt.date(2022, 3, 15), dt.date(2022, 5, 2), ("United Kingdom",))
    df = filtered_lines(scan_fact(spark, stored_fact), flt)
    text = plan(df)
    assert "PartitionFilters: [isnotnull(invoice_month" in text
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,United Kingdom)]" in text
    assert {r.invoice_month for r in df.select("invoice_month").distinct().collect()} == {
        dt.date(2022, 3, 31), dt.date(2022, 4, 30), dt.date(2022, 5, 31)}


def test_monthly_revenue_reads_two_columns(spark, stored_fact):
    text = plan(revenue.mrr_monthly(scan_fact(spark, stored_fact)))
    assert "ReadSchema: struct<line_revenue:double>" in text


def test_stored_fact_is_partitioned_by_month(spark, stored_fact):
    import os

    months = [p for p in os.listdir(stored_fact) if p.startswith("invoice_month=")]
    assert len(months) == scan_fact(spark, stored_fact).select("invoice_month").distinct().count()


def test_request_batch_reads_stored_aggregates(spark, sf_dir, stored_fact):
    requests = spark.read.parquet(f"{sf_dir}/report_requests.parquet")
    text = plan(report_tables_per_request(requests, scan_fact(spark, stored_fact)))
    assert "line_revenue" not in text and "Scan ExistingRDD" in text


def test_jvm_compiles_the_cleaning_stage(spark, sf_dir, capsys):
    """By default the JVM interprets methods of more than 8000 bytes for ever."""
    raw = spark.read.parquet(f"{sf_dir}/retail_lines.parquet")
    cleaning.clean_parsed(cleaning.parse_lines(raw), "source_file").explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
