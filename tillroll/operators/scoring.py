"""Scoring each customer's chance of buying next month from their purchase history.

Features are built per customer and calendar month, from the customer's first
purchase month up to the last month of history, with windows partitioned by
customer (a customer has at most one row per month, so no partition is large):
bought this month, in each of the two months before, months since the last
purchase, months with purchases so far, revenue so far and this month, and
tenure. A logistic regression (Spark ML, trained on the executors) learns
"buys in month M + 1" from month-M features of every month with a known
outcome, and scores every customer on the last month of history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import as_double, money_sum
from tillroll.session import cut_lineage

FEATURES = ("active", "active_1", "active_2", "recency", "frequency", "log_monetary", "log_month_revenue",
            "month_invoices", "tenure")


def customer_month_features(fct: DataFrame, last_month: dt.date) -> DataFrame:
    """One row per customer and month from first purchase to `last_month`, with `label` = bought next month."""
    last = F.last_day(F.lit(last_month))
    lines = fct.filter(F.col("invoice_month") <= last)
    monthly = lines.groupBy("customer_id", "invoice_month").agg(
        as_double(money_sum("line_revenue")).alias("month_revenue"),
        F.count_distinct("invoice_no").alias("month_invoices"),
    )
    first = monthly.groupBy("customer_id").agg(F.min("invoice_month").alias("first_month"))
    # Calendar months of the history: one row per month, safe to broadcast.
    months = (
        lines.agg(F.min("invoice_month").alias("lo"))
        .select(F.explode(F.sequence(F.trunc("lo", "month"), F.trunc(last, "month"),
                                     F.expr("INTERVAL 1 MONTH"))).alias("m"))
        .select(F.last_day("m").alias("invoice_month"))
    )
    grid = first.join(F.broadcast(months), F.col("invoice_month") >= F.col("first_month"))
    rows = grid.join(monthly, ["customer_id", "invoice_month"], "left").fillna(
        0, ["month_revenue", "month_invoices"])
    by_customer = Window.partitionBy("customer_id").orderBy("invoice_month")
    so_far = by_customer.rowsBetween(Window.unboundedPreceding, 0)
    active = (F.col("month_invoices") > 0).cast("double")
    return (
        rows.withColumn("active", active)
        .withColumn("active_1", F.coalesce(F.lag("active", 1).over(by_customer), F.lit(0.0)))
        .withColumn("active_2", F.coalesce(F.lag("active", 2).over(by_customer), F.lit(0.0)))
        .withColumn("last_active", F.max(F.when(F.col("active") > 0, F.col("invoice_month"))).over(so_far))
        .withColumn("recency", F.months_between("invoice_month", "last_active"))
        .withColumn("frequency", F.sum("active").over(so_far))
        .withColumn("log_monetary", F.log1p(F.sum("month_revenue").over(so_far)))
        .withColumn("log_month_revenue", F.log1p("month_revenue"))
        .withColumn("tenure", F.months_between("invoice_month", "first_month"))
        .withColumn("month_invoices", F.col("month_invoices").cast("double"))
        .withColumn("label", F.lead("active").over(by_customer))
    )


def next_month_buyer_scores(fct: DataFrame, history_end: dt.date) -> DataFrame:
    """(customer_id, score): estimated chance that each customer buys in the month after `history_end`.

    Only lines up to `history_end` are read. Every customer with lines by then
    gets a score in [0, 1].
    """
    # Read by training and by scoring: materialise the features once.
    features = cut_lineage(customer_month_features(fct, history_end))
    last = F.last_day(F.lit(history_end))
    training = features.filter((F.col("invoice_month") < last) & F.col("label").isNotNull())
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ]).fit(training)
    current = features.filter(F.col("invoice_month") == last)
    return model.transform(current).select(
        "customer_id", vector_to_array("probability")[1].alias("score"))
