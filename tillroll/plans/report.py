"""The KPI report for one filter: five headline numbers and the tables behind the charts.

All sections are derived from one fact-table DataFrame, i.e. one listing of its
files, so they describe the same snapshot. Retention is deliberately unfiltered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.display import percent_one_decimal, pounds_pence, pounds_whole
from tillroll.functions.money import as_double, money_sum
from tillroll.operators.customers import clv_median
from tillroll.operators.filters import ReportFilter, filtered_lines
from tillroll.operators.orders import aov_by_invoice
from tillroll.operators.products import top_product_revenue, top_products_labeled
from tillroll.operators.retention import latest_retention, retention_series
from tillroll.operators.revenue import mrr_monthly, revenue_by_country
from tillroll.session import cut_lineage

KPI_COLUMNS = ("current_mrr", "latest_retention", "aov", "median_clv", "top_product_revenue")
SECTIONS = ("mrr", "retention", "top_products", "country", "kpi")


def current_mrr(lines: DataFrame) -> DataFrame:
    """Revenue of the last month that has lines; one row, null without lines."""
    monthly = lines.groupBy("invoice_month").agg(money_sum("line_revenue").alias("mrr"))
    return monthly.agg(as_double(F.max_by("mrr", "invoice_month")).alias("current_mrr"))


def _pivot_one_row(parts: list[tuple[str, DataFrame]]) -> DataFrame:
    """Stack one-row, one-column frames as (name, value) and turn them into one row."""
    stacked = None
    for name, frame in parts:
        one = frame.select(F.lit(name).alias("name"), F.col(frame.columns[0]).cast("double").alias("value"))
        stacked = one if stacked is None else stacked.unionByName(one)
    return stacked.agg(*[F.max(F.when(F.col("name") == n, F.col("value"))).alias(n) for n, _ in parts])


def kpi_snapshot(fct: DataFrame, flt: ReportFilter, mode: str | None = "calendar") -> DataFrame:
    """Exactly one row of the five headline KPIs; each null when its input is empty."""
    lines = filtered_lines(fct, flt)
    return _pivot_one_row([
        ("current_mrr", current_mrr(lines)),
        ("latest_retention", latest_retention(fct, mode)),
        ("aov", aov_by_invoice(lines)),
        ("median_clv", clv_median(lines)),
        ("top_product_revenue", top_product_revenue(lines)),
    ])


def kpi_display(snapshot: DataFrame) -> DataFrame:
    """The KPI row as display text: £1,234 / 12.3% / £1,234.56, N/A for missing values."""
    return snapshot.select(
        pounds_whole(F.col("current_mrr")).alias("mrr_text"),
        percent_one_decimal(F.col("latest_retention")).alias("retention_text"),
        pounds_pence(F.col("aov")).alias("aov_text"),
        pounds_whole(F.col("median_clv")).alias("median_clv_text"),
        pounds_whole(F.col("top_product_revenue")).alias("top_product_text"),
    )


def _section(name: str, frame: DataFrame, key, value) -> DataFrame:
    return frame.select(F.lit(name).alias("section"), key.cast("string").alias("key"),
                        value.cast("double").alias("value"))


def report_sections(fct: DataFrame, lines: DataFrame, mode: str | None, top_n: int) -> dict[str, DataFrame]:
    # The retention series (one row per month) feeds a section and a KPI: compute it once.
    series = cut_lineage(retention_series(fct, mode))
    latest = series.agg(F.max_by("retention_rate", "invoice_month").alias("latest_retention"))
    snapshot = _pivot_one_row([
        ("current_mrr", current_mrr(lines)),
        ("latest_retention", latest),
        ("aov", aov_by_invoice(lines)),
        ("median_clv", clv_median(lines)),
        ("top_product_revenue", top_product_revenue(lines)),
    ])
    kpis = snapshot.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), F.col(k).alias("v")) for k in KPI_COLUMNS
    ])).alias("kv"))
    month_key = F.date_format("invoice_month", "yyyy-MM-dd")
    return {
        "mrr": _section("mrr", mrr_monthly(lines), month_key, F.col("mrr")),
        "retention": _section("retention", series, month_key, F.col("retention_rate")),
        "top_products": _section("top_products", top_products_labeled(lines, top_n), F.col("label"),
                                 F.col("total_revenue")),
        "country": _section("country", revenue_by_country(lines), F.col("country"), F.col("revenue")),
        "kpi": _section("kpi", kpis, F.col("kv.k"), F.col("kv.v")),
    }


def report_tables(fct: DataFrame, flt: ReportFilter, mode: str | None = "calendar", top_n: int = 10,
                  output_dir: str | None = None) -> DataFrame:
    """Every table behind the report, stacked as (section, key, value).

    With `output_dir`, each section is also written as its own Parquet table
    `<output_dir>/<section>` and the stacked result is read back from them.
    Every section reads the columns it needs, so pass a stored fact table.
    """
    lines = filtered_lines(fct, flt)
    if output_dir is None:
        sections = report_sections(fct, lines, mode, top_n)
        return _stack(sections.values())
    for name, frame in report_sections(fct, lines, mode, top_n).items():
        frame.write.mode("overwrite").parquet(f"{output_dir}/{name}")
    spark = fct.sparkSession
    return _stack(spark.read.parquet(f"{output_dir}/{name}") for name in SECTIONS)


def _stack(frames) -> DataFrame:
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    return out
