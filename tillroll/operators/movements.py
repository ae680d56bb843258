"""What changed monthly revenue: new, returning, growing, shrinking and lost customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import as_double, money_sum

MOVEMENTS = ("new_revenue", "returning_revenue", "expansion", "contraction", "lost_revenue")


def mrr_movements(fct: DataFrame) -> DataFrame:
    """Each calendar month's opening revenue, the five movements and its closing revenue.

    Months run from the first to the last with lines, without gaps. A customer is
    new in their first month, returning after a month without lines, and lost in
    the month after one with lines. Lines are summed by customer and month first;
    the windows see one row per customer and month, or per calendar month.
    """
    per_customer = fct.groupBy("customer_id", "invoice_month").agg(money_sum("line_revenue").alias("revenue"))
    history = Window.partitionBy("customer_id").orderBy("invoice_month")
    month, revenue = F.col("invoice_month"), F.col("revenue")
    steps = per_customer.select(
        month,
        revenue,
        F.lag("invoice_month").over(history).alias("before"),
        (revenue - F.lag("revenue").over(history)).alias("change"),
        F.lead("invoice_month").over(history).alias("after"),
        F.last_day(F.add_months(month, 1)).alias("next_month"),
    )
    stayed = F.col("before") == F.last_day(F.add_months(month, -1))
    gained = steps.groupBy("invoice_month").agg(
        F.sum(F.when(F.col("before").isNull(), revenue)).alias("new_revenue"),
        F.sum(F.when(~stayed, revenue)).alias("returning_revenue"),
        F.sum(F.when(stayed & (F.col("change") > 0), F.col("change"))).alias("expansion"),
        F.sum(F.when(stayed & (F.col("change") < 0), F.col("change"))).alias("contraction"),
        F.sum("revenue").alias("closing_mrr"),
    )
    lost = steps.filter(~F.col("after").eqNullSafe(F.col("next_month"))).groupBy(F.col("next_month").alias("invoice_month")).agg(
        F.sum(-revenue).alias("lost_revenue")
    )
    span = fct.agg(F.min("invoice_month").alias("first"), F.max("invoice_month").alias("last"))
    starts = F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("INTERVAL 1 MONTH"))
    months = span.filter("first IS NOT NULL").select(F.explode(starts).alias("start")).select(F.last_day("start").alias("invoice_month"))
    table = months.join(gained, "invoice_month", "left").join(lost, "invoice_month", "left")
    filled = table.select("invoice_month", *[as_double(F.coalesce(c, F.lit(0))).alias(c) for c in (*MOVEMENTS, "closing_mrr")])
    opening = F.lag("closing_mrr", 1, 0.0).over(Window.orderBy("invoice_month"))
    return filled.select("invoice_month", opening.alias("opening_mrr"), *MOVEMENTS, "closing_mrr").orderBy("invoice_month")
