"""Customer-level metrics: activity, lifetime value, cohorts, RFM."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import as_double, money_sum, safe_ratio
from tillroll.operators.orders import order_totals
from tillroll.operators.statistics import exact_median


def customer_months(fct: DataFrame) -> DataFrame:
    """Distinct (customer_id, invoice_month) pairs: who bought in which month."""
    return fct.select("customer_id", "invoice_month").distinct()


def customer_monthly_active(fct: DataFrame) -> DataFrame:
    """Exact number of distinct buying customers per month."""
    return fct.groupBy("invoice_month").agg(F.count_distinct("customer_id").alias("active_customers"))


def customer_lifetime_value(fct: DataFrame) -> DataFrame:
    """Observed spend per customer.

    `order_count` counts distinct invoices, while `avg_order_value` averages
    (invoice, month, customer) groups, so it is not always total / order_count.
    """
    return (
        order_totals(fct)
        .groupBy("customer_id")
        .agg(
            F.min("invoice_month").alias("first_order_month"),
            F.max("invoice_month").alias("last_order_month"),
            F.count_distinct("invoice_no").alias("order_count"),
            F.sum("order_total").alias("__total"),
            F.count(F.lit(1)).alias("__orders"),
        )
        .select(
            "customer_id", "first_order_month", "last_order_month", "order_count",
            as_double("__total").alias("total_revenue"),
            safe_ratio(F.col("__total"), F.col("__orders")).alias("avg_order_value"),
        )
    )


def clv_median(fct: DataFrame) -> DataFrame:
    """Exact median of customers' total revenue; one row, null without customers."""
    return exact_median(customer_lifetime_value(fct), "total_revenue", out_col="median_clv")


def approx_clv_median(fct: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median customer value from a mergeable sketch; rank error at most n / accuracy."""
    totals = fct.groupBy("customer_id").agg(money_sum("line_revenue").alias("total"))
    return totals.agg(
        F.percentile_approx(as_double("total"), 0.5, accuracy).alias("approx_median_clv")
    )


def cohort_retention(fct: DataFrame) -> DataFrame:
    """Customers grouped by first purchase month, counted in each later month they buy."""
    active = customer_months(fct)
    first = F.min("invoice_month").over(Window.partitionBy("customer_id"))
    counts = (
        active.withColumn("cohort_month", first)
        .groupBy("cohort_month", "invoice_month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    # Every customer buys in their cohort month, so the month-0 count is the cohort size.
    size = F.max(F.when(F.col("invoice_month") == F.col("cohort_month"), F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month",
        F.months_between("invoice_month", "cohort_month").cast("int").alias("months_since"),
        "active_customers",
        size.alias("cohort_size"),
        safe_ratio(F.col("active_customers"), size).alias("share"),
    )


def rfm_table(fct: DataFrame, reference_date: dt.date) -> DataFrame:
    """Recency, frequency and monetary value per customer as of `reference_date`.

    Lines dated after the reference date are not counted.
    """
    ref = F.lit(reference_date)
    upto = fct.filter(F.col("invoice_timestamp") < F.date_add(ref, 1).cast("timestamp_ntz"))
    return upto.groupBy("customer_id").agg(
        F.max("invoice_timestamp").alias("last_purchase"),
        F.count_distinct("invoice_no").alias("frequency"),
        as_double(money_sum("line_revenue")).alias("monetary"),
    ).select(
        "customer_id", "last_purchase",
        F.datediff(ref, F.to_date("last_purchase")).cast("int").alias("recency_days"),
        "frequency", "monetary",
    )


def customer_countries(fct: DataFrame) -> DataFrame:
    """Customers buying under two or more country values, with their main country."""
    per_country = fct.groupBy("customer_id", "country").agg(money_sum("line_revenue").alias("rev"))
    # Most revenue first, then the smaller name, null names last.
    preference = F.struct(-F.col("rev"), F.col("country").isNull(), F.col("country"))
    return (
        per_country.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("countries"),
            F.min_by("country", preference).alias("main_country"),
            as_double(F.sum("rev")).alias("revenue"),
        )
        .filter(F.col("countries") >= 2)
    )
