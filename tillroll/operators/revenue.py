"""Revenue rollups: by month, country, customer and product.

Every rollup is a single `groupBy` whose partial aggregation runs before the
shuffle, so a hot key (a wholesale customer, the home country, the postage
line) is combined on each executor and never crowds one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import as_double, money_sum, safe_ratio


def mrr_monthly(fct: DataFrame) -> DataFrame:
    """Revenue per month with lines, ascending; months without lines are absent."""
    return (
        fct.groupBy("invoice_month")
        .agg(as_double(money_sum("line_revenue")).alias("mrr"))
        .orderBy("invoice_month")
    )


def revenue_by_country_monthly(fct: DataFrame) -> DataFrame:
    """Revenue per month and country (a null country is its own group)."""
    return (
        fct.groupBy("invoice_month", "country")
        .agg(as_double(money_sum("line_revenue")).alias("revenue"))
        .orderBy(F.col("invoice_month"), F.col("revenue").desc(), F.col("country").asc_nulls_last())
    )


def revenue_by_country(fct: DataFrame) -> DataFrame:
    """Revenue per country, largest first, ties by country."""
    return (
        fct.groupBy("country")
        .agg(as_double(money_sum("line_revenue")).alias("revenue"))
        .orderBy(F.col("revenue").desc(), F.col("country").asc_nulls_last())
    )


def country_share(fct: DataFrame) -> DataFrame:
    """Each country's revenue, its share of all revenue and its distinct customers."""
    per_country = fct.groupBy("country").agg(
        money_sum("line_revenue").alias("revenue_exact"),
        F.count_distinct("customer_id").alias("customers"),
    )
    # One row per country: the total over this small table runs in one task.
    total = F.sum("revenue_exact").over(Window.partitionBy())
    return per_country.select(
        "country",
        as_double("revenue_exact").alias("revenue"),
        safe_ratio(F.col("revenue_exact"), total).alias("share"),
        "customers",
    )


def customer_monthly_revenue(fct: DataFrame) -> DataFrame:
    """Revenue, distinct invoices and lines of each customer in each month."""
    return fct.groupBy("customer_id", "invoice_month").agg(
        as_double(money_sum("line_revenue")).alias("revenue"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
    )


def product_monthly_revenue(fct: DataFrame) -> DataFrame:
    """Revenue, units and distinct customers of each (stock code, description) per month."""
    return fct.groupBy("stock_code", "description", "invoice_month").agg(
        as_double(money_sum("line_revenue")).alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
        F.count_distinct("customer_id").alias("customers"),
    )
