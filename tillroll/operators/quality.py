"""Data-quality reports on raw and clean lines.

They explain the numbers the metrics produce: repeated lines that are counted
twice, invoices that split into several orders, sales dropped for lacking a
customer, cancellations that are dropped rather than netted, late workbook
rows, and whether all views add up to the same revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import as_double, money_sum, safe_ratio
from tillroll.operators.cleaning import clean_parsed, is_cancellation, parse_lines
from tillroll.operators.customers import customer_lifetime_value
from tillroll.operators.orders import order_revenue
from tillroll.operators.products import product_totals
from tillroll.operators.revenue import mrr_monthly, revenue_by_country_monthly
from tillroll.schema import FACT_COLUMNS


LINES_PER_TASK = 250_000


def duplicate_lines(fct: DataFrame, lines: int) -> DataFrame:
    """Distinct fact rows (nulls equal) occurring two or more times, with their count.

    Few lines are repeated, so a task that counts them holds nearly all that it
    reads. `lines`, roughly the number of rows, sets the number of tasks, which
    keeps the memory of each the same however large the table is.
    """
    return (
        fct.repartition(lines // LINES_PER_TASK + 1, *FACT_COLUMNS)
        .groupBy(*FACT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def invoices_spanning_groups(fct: DataFrame) -> DataFrame:
    """Invoices whose lines fall in two or more months or customers."""
    groups = fct.groupBy("invoice_no", "invoice_month", "customer_id").agg(
        money_sum("line_revenue").alias("total")
    )
    return (
        groups.groupBy("invoice_no")
        .agg(
            F.count_distinct("invoice_month").alias("months"),
            F.count_distinct("customer_id").alias("customers"),
            as_double(F.sum("total")).alias("revenue"),
        )
        .filter((F.col("months") >= 2) | (F.col("customers") >= 2))
    )


# Workbook names end in _YYYY_MM.xlsx: the month the file was issued for.
FILE_MONTH_PATTERN = r"_(\d{4})_(\d{2})\.xlsx$"


def late_lines(raw: DataFrame) -> DataFrame:
    """Clean lines filed in a workbook of a later month than their invoice month."""
    clean = clean_parsed(parse_lines(raw), "source_file")
    year = F.regexp_extract("source_file", FILE_MONTH_PATTERN, 1).try_cast("int")
    month = F.regexp_extract("source_file", FILE_MONTH_PATTERN, 2).try_cast("int")
    file_month = F.last_day(F.try_make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0)))
    return (
        clean.filter(F.col("invoice_month") < file_month)
        .groupBy("source_file", "invoice_month")
        .agg(
            F.count(F.lit(1)).alias("late_lines"),
            as_double(money_sum("line_revenue")).alias("late_revenue"),
        )
    )


def anonymous_revenue(raw: DataFrame) -> DataFrame:
    """Monthly revenue of lines that fail only for lacking a customer, beside clean revenue."""
    parsed = parse_lines(raw)
    reason = F.col("_reason")
    identified = reason.isNull()
    # Anonymous lines pass every rule except the customer one: re-check the later rules.
    anonymous = (
        (reason == "missing_customer")
        & ~is_cancellation(F.col("_invoice_no"))
        & (F.col("_quantity") > 0)
        & (F.col("_unit_price") > 0)
    )
    revenue = F.col("_quantity") * F.col("_unit_price")
    monthly = (
        parsed.filter(identified | anonymous)
        .groupBy(F.last_day("_invoice_timestamp").alias("invoice_month"))
        .agg(
            F.coalesce(money_sum(F.when(identified, revenue)), F.lit(0)).alias("__ident"),
            F.coalesce(money_sum(F.when(~identified, revenue)), F.lit(0)).alias("__anon"),
        )
    )
    return monthly.select(
        "invoice_month",
        as_double("__ident").alias("identified_revenue"),
        as_double("__anon").alias("anonymous_revenue"),
        safe_ratio(F.col("__anon"), F.col("__ident") + F.col("__anon")).alias("anonymous_share"),
    )


def cancellation_summary(raw: DataFrame) -> DataFrame:
    """Monthly count, distinct invoices and value of complete cancellation lines."""
    parsed = parse_lines(raw)
    complete = (
        F.col("_invoice_no").isNotNull() & F.col("_invoice_timestamp").isNotNull()
        & F.col("_stock_code").isNotNull() & F.col("_quantity").isNotNull()
        & F.col("_unit_price").isNotNull() & F.col("_customer_id").isNotNull()
    )
    return (
        parsed.filter(complete & is_cancellation(F.col("_invoice_no")))
        .groupBy(F.last_day("_invoice_timestamp").alias("invoice_month"))
        .agg(
            F.count(F.lit(1)).alias("cancelled_lines"),
            F.count_distinct("_invoice_no").alias("cancelled_invoices"),
            as_double(money_sum(F.abs(F.col("_quantity")) * F.col("_unit_price"))).alias("cancelled_value"),
        )
    )


def revenue_reconciliation(fct: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Total revenue as summed by each metric view, and whether all agree within `tolerance`."""
    totals = [
        ("fact_total", fct.select(F.col("line_revenue").alias("v"))),
        ("order_total", order_revenue(fct).select(F.col("order_revenue").alias("v"))),
        ("mrr_total", mrr_monthly(fct).select(F.col("mrr").alias("v"))),
        ("clv_total", customer_lifetime_value(fct).select(F.col("total_revenue").alias("v"))),
        ("country_total", revenue_by_country_monthly(fct).select(F.col("revenue").alias("v"))),
        ("product_total", product_totals(fct).select(as_double("total_exact").alias("v"))),
    ]
    # Each total is a one-row aggregate; stacking them and pivoting avoids any cross join.
    stacked = None
    for name, frame in totals:
        one = frame.agg(money_sum("v").alias("v")).select(F.lit(name).alias("name"), "v")
        stacked = one if stacked is None else stacked.unionByName(one)
    wide = stacked.agg(*[F.max(F.when(F.col("name") == n, F.col("v"))).alias(n) for n, _ in totals])
    names = [n for n, _ in totals]
    hi = F.greatest(*[F.col(n) for n in names])
    lo = F.least(*[F.col(n) for n in names])
    scale = F.greatest(*[F.abs(F.col(n)) for n in names])
    agree = (hi - lo).cast("double") <= F.lit(tolerance) * scale.cast("double")
    return wide.select(*[as_double(n).alias(n) for n in names], F.coalesce(agree, F.lit(True)).alias("agree"))


