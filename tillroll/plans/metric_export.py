"""Exporting every metric view of a stored warehouse, with a manifest of what was exported."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import as_double, money_sum
from tillroll.plans.views import METRIC_VIEWS, STORED_TABLES
from tillroll.schema import FACT_TABLE
from tillroll.sources.loads import Warehouse

# The column of each relation that adds up to the revenue of all clean lines.
REVENUE_COLUMNS = {
    FACT_TABLE: "line_revenue",
    "order_revenue": "order_revenue",
    "mrr_monthly": "mrr",
    "customer_lifetime_value": "total_revenue",
    "top_products_by_revenue": "total_revenue",
    "revenue_by_country_monthly": "revenue",
}


def export_metrics(spark: SparkSession, location: str, target: str) -> DataFrame:
    """Write each metric view of the warehouse at `location` to `target`/<view>; returns name, row_count and revenue.

    The manifest also counts the two stored tables. Revenue is null for relations
    that don't hold it. The views are opened in `spark`, which needs to know
    nothing of the load.
    """
    Warehouse(spark, location).open()
    manifest = []
    for name in (*STORED_TABLES, *METRIC_VIEWS):
        relation = spark.table(name)
        if name in METRIC_VIEWS:
            relation.write.parquet(f"{target}/{name}")
            relation = spark.read.parquet(f"{target}/{name}")
        revenue = as_double(F.coalesce(money_sum(REVENUE_COLUMNS[name]), F.lit(0))) if name in REVENUE_COLUMNS else F.lit(None).cast("double")
        manifest.append(relation.agg(F.count(F.lit(1)).alias("row_count"), revenue.alias("revenue")).select(F.lit(name).alias("name"), "*"))
    return reduce(DataFrame.unionByName, manifest)
