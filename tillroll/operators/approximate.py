"""Sketch-based metrics for data too large for exact distinct counts or quantiles.

HyperLogLog++ (`approx_count_distinct`) and the Greenwald-Khanna quantile
sketch (`percentile_approx`) are mergeable: each executor builds a small sketch
of its rows and only the sketches are shuffled, so a month or a hot customer
never gathers its raw values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import as_double
from tillroll.operators.orders import order_totals

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000
DECILES = [i / 10 for i in range(1, 10)]


def approx_active_customers(fct: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buyers per month (relative standard deviation `rsd`); months exact."""
    return fct.groupBy("invoice_month").agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_active_customers"))


def approx_order_value_deciles(fct: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Deciles 1..9 of order value per month; each is an actual order value whose rank is
    within n / accuracy of the decile's rank."""
    orders = order_totals(fct).select("invoice_month", as_double("order_total").alias("v"))
    sketches = orders.groupBy("invoice_month").agg(
        F.percentile_approx("v", DECILES, accuracy).alias("q"))
    return sketches.select(
        "invoice_month", F.posexplode("q").alias("pos", "value")
    ).select("invoice_month", (F.col("pos") + 1).cast("int").alias("decile"), "value")
