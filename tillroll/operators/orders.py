"""Orders and average order value.

Two definitions of an order coexist, as in the metric layer they reproduce:
the metric views count (invoice, month, customer) groups, while the report's
headline AOV counts distinct invoice numbers. They differ when an invoice's
lines span months or customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import as_double, money_sum, safe_ratio

ORDER_KEYS = ("invoice_no", "invoice_month", "customer_id")


def order_totals(fct: DataFrame) -> DataFrame:
    """(invoice, month, customer) groups with their exact decimal revenue `order_total`."""
    return fct.groupBy(*ORDER_KEYS).agg(money_sum("line_revenue").alias("order_total"))


def order_revenue(fct: DataFrame) -> DataFrame:
    """Revenue of each order, an order being an invoice within one month and one customer."""
    return order_totals(fct).select(*ORDER_KEYS, as_double("order_total").alias("order_revenue"))


def aov_overall(fct: DataFrame) -> DataFrame:
    """Sum of order revenue / number of orders; one row, null when there are no orders."""
    return order_totals(fct).agg(safe_ratio(F.sum("order_total"), F.count(F.lit(1))).alias("aov"))


def aov_monthly(fct: DataFrame) -> DataFrame:
    """Average order value per month, ascending."""
    return (
        order_totals(fct)
        .groupBy("invoice_month")
        .agg(safe_ratio(F.sum("order_total"), F.count(F.lit(1))).alias("aov"))
        .orderBy("invoice_month")
    )


def aov_by_invoice(fct: DataFrame) -> DataFrame:
    """Revenue / distinct invoice numbers (an invoice spanning months counts once); null if empty."""
    per_invoice = fct.groupBy("invoice_no").agg(money_sum("line_revenue").alias("invoice_total"))
    return per_invoice.agg(safe_ratio(F.sum("invoice_total"), F.count(F.lit(1))).alias("aov"))
