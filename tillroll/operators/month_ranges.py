"""Distinct buyers of every range of months.

Monthly numbers of buyers can't be added up, since many buy in several months.
But within a range each buyer has exactly one first purchase: in a month of the
range whose purchase before, if any, lies ahead of the range. So buyers are
counted once by (month, month of the purchase before), a table as small as the
calendar squared, and the buyers of any range are a sum over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import money_sum, safe_ratio
from tillroll.operators.sqlparts import WITH_FACT, money
from tillroll.session import cut_lineage


def buyers_by_gap(fct: DataFrame) -> DataFrame:
    """Buyers and revenue by month and by the month in which these buyers had last bought before (null: never)."""
    by_customer = fct.groupBy("customer_id", "invoice_month").agg(money_sum("line_revenue").alias("revenue"))
    before = F.lag("invoice_month").over(Window.partitionBy("customer_id").orderBy("invoice_month"))
    return by_customer.withColumn("month_before", before).groupBy("invoice_month", "month_before").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("revenue").alias("revenue"))


def buyers_by_month_range(fct: DataFrame) -> DataFrame:
    """Exact distinct buyers and revenue per buyer for each pair of months with lines, both included."""
    gaps = cut_lineage(buyers_by_gap(fct))
    months = gaps.groupBy("invoice_month").agg(F.sum("revenue").alias("revenue"))
    first = months.agg(F.min("invoice_month")).first()[0]
    # A month adds its revenue to every range that reaches it, but its buyers only
    # to those that start after their purchase before.
    additions = gaps.select("invoice_month", "month_before", "buyers", F.lit(0).alias("revenue")).unionByName(
        months.select("invoice_month", F.lit(None).cast("date").alias("month_before"), F.lit(0).alias("buyers"), "revenue"))
    earliest_start = F.coalesce(F.date_add("month_before", 1), F.trunc(F.lit(first).cast("date"), "month"))
    starts = F.sequence(earliest_start, F.trunc("invoice_month", "month"), F.expr("INTERVAL 1 MONTH"))
    by_range = (
        additions.select(F.explode(starts).alias("start"), F.col("invoice_month").alias("last_month"), "buyers", "revenue")
        .groupBy(F.last_day("start").alias("first_month"), "last_month")
        .agg(F.sum("buyers").alias("buyers"), F.sum("revenue").alias("revenue"))
        .join(months.select(F.col("invoice_month").alias("first_month")), "first_month", "left_semi")
    )
    so_far = Window.partitionBy("first_month").orderBy("last_month")
    buyers = F.sum("buyers").over(so_far)
    return by_range.select("first_month", "last_month", buyers.alias("active_customers"),
                           safe_ratio(F.sum("revenue").over(so_far), buyers).alias("revenue_per_customer"))


BUYERS_BY_MONTH_RANGE_SQL = f"""{WITH_FACT},
months AS (SELECT DISTINCT invoice_month AS month FROM fct),
spent AS (SELECT customer_id, invoice_month, sum({money('line_revenue')}) AS revenue FROM fct GROUP BY ALL)
SELECT a.month AS first_month, b.month AS last_month, count(DISTINCT customer_id) AS active_customers,
       CAST(sum(revenue) AS DOUBLE) / count(DISTINCT customer_id) AS revenue_per_customer
FROM months a JOIN months b ON a.month <= b.month JOIN spent ON invoice_month BETWEEN a.month AND b.month
GROUP BY ALL"""
