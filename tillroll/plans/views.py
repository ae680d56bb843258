"""The nine metric views, registered by name so they can be queried with SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import customers, orders, products, retention, revenue
from tillroll.schema import FACT_TABLE, RAW_TABLE

METRIC_VIEWS: dict[str, Callable[..., DataFrame]] = {
    "order_revenue": orders.order_revenue,
    "mrr_monthly": revenue.mrr_monthly,
    "customer_monthly_active": customers.customer_monthly_active,
    "customer_retention_monthly": retention.customer_retention_monthly,
    "aov_overall": orders.aov_overall,
    "aov_monthly": orders.aov_monthly,
    "customer_lifetime_value": customers.customer_lifetime_value,
    "top_products_by_revenue": products.top_products_by_revenue,
    "revenue_by_country_monthly": revenue.revenue_by_country_monthly,
}
STORED_TABLES = (RAW_TABLE, FACT_TABLE)


def register_metric_views(fct: DataFrame, retention_mode: str | None = retention.CALENDAR) -> list[str]:
    """Create or replace session views of the nine metrics over `fct`.

    Views hold plans, not data: querying one reads the fact table it was
    defined on, and registering them runs no job. A load in the same session
    refreshes them; after a load elsewhere call `refresh_relations`.
    `customer_retention_monthly` follows `retention_mode`.
    """
    for name, metric in METRIC_VIEWS.items():
        if name == "customer_retention_monthly":
            frame = retention.retention_series(fct, retention_mode)
        else:
            frame = metric(fct)
        frame.createOrReplaceTempView(name)
    return list(METRIC_VIEWS)


def refresh_relations(spark: SparkSession) -> None:
    """Let the registered tables and views see the files that their tables consist of now."""
    registered = {t.name for t in spark.catalog.listTables()}
    for name in (*STORED_TABLES, *METRIC_VIEWS):
        if name in registered:
            spark.catalog.refreshTable(name)


def monthly_report(spark: SparkSession) -> DataFrame:
    """Revenue, active customers and average order value of each month, from the registered views."""
    monthly = spark.table("mrr_monthly")
    for view in ("customer_monthly_active", "aov_monthly"):
        monthly = monthly.join(spark.table(view), "invoice_month", "left")
    return monthly.select("invoice_month", "mrr", "active_customers", "aov")


def view_row_counts(spark: SparkSession) -> DataFrame:
    """(view_name, row_count) of each metric view, queried through SQL by its name."""
    out = None
    for name in METRIC_VIEWS:
        one = spark.sql(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}")
        out = one if out is None else out.unionByName(one)
    return out


def register_stored_tables(spark: SparkSession, raw_path: str, fact_path: str) -> None:
    """Expose the stored raw and fact tables to SQL under their table names."""
    from tillroll.sources.warehouse import scan_fact

    spark.read.parquet(raw_path).createOrReplaceTempView(RAW_TABLE)
    scan_fact(spark, fact_path).createOrReplaceTempView(FACT_TABLE)


def list_relations(spark: SparkSession) -> DataFrame:
    """The stored tables (kind 'table') and metric views (kind 'view') registered in this session."""
    registered = {t.name for t in spark.catalog.listTables()}
    rows = [(n, "table") for n in STORED_TABLES if n in registered]
    rows += [(n, "view") for n in METRIC_VIEWS if n in registered]
    return spark.createDataFrame(rows, "name string, kind string").withColumn(
        "name", F.col("name")
    )
