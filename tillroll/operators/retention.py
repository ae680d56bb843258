"""Month-over-month customer retention.

Two readings are offered:

* ``calendar`` (the documented definition): for month M with sales, the share
  of the previous calendar month's buyers who buy again in M; 0.0 when nobody
  returns; no row when the previous month had no sales.
* ``as_written``: the metric view as its SQL computes it. It steps back one
  month from a month-end date, keeping the day number, and joins on equality,
  so months after a shorter month (and months where nobody returns) are lost.

Lines are first reduced to distinct (customer, month) pairs. A lag over each
customer's months then finds returning buyers, so a customer with many lines
never multiplies rows, and the wholesale customer is one short partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import safe_ratio
from tillroll.operators.customers import customer_months

CALENDAR = "calendar"
AS_WRITTEN = "as_written"
RETENTION_COLUMNS = ("invoice_month", "customers_previous", "customers_retained", "retention_rate")


def normalize_mode(mode: str | None) -> str:
    """`as_written` when asked for; anything else, including null, reads as `calendar`."""
    return AS_WRITTEN if mode == AS_WRITTEN else CALENDAR


def previous_calendar_month(month) -> F.Column:
    return F.last_day(F.add_months(month, -1))


def month_pairs(fct: DataFrame) -> DataFrame:
    """Each month with data and the date one month before it, day kept and clamped.

    Mar 31 gives Feb 28 (or 29) and Jan 31 gives Dec 31, but Apr 30 gives
    Mar 30, which is not a month end; that is why the view loses months.
    """
    months = fct.select(F.col("invoice_month").alias("month")).distinct()
    return months.select("month", F.add_months("month", -1).alias("prev_month"))


def monthly_activity(fct: DataFrame) -> DataFrame:
    """Per month: distinct buyers and buyers who also bought in the previous calendar month."""
    active = customer_months(fct)
    by_customer = Window.partitionBy("customer_id").orderBy("invoice_month")
    returning = F.lag("invoice_month").over(by_customer) == previous_calendar_month(F.col("invoice_month"))
    return (
        active.withColumn("__returning", F.coalesce(returning, F.lit(False)))
        .groupBy("invoice_month")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.count_if("__returning").alias("customers_retained"),
        )
    )


def retained_customers(fct: DataFrame) -> DataFrame:
    """Per month with lines: buyers who also bought in the previous calendar month (0 if none)."""
    return monthly_activity(fct).select("invoice_month", "customers_retained")


def _retention_rows(fct: DataFrame) -> DataFrame:
    activity = monthly_activity(fct)
    # One row per month with sales, bounded by the calendar span: the previous
    # row of this small table is the previous month with sales.
    by_month = Window.orderBy("invoice_month")
    stepped = activity.select(
        "*",
        F.lag("invoice_month").over(by_month).alias("__prev_month"),
        F.lag("active_customers").over(by_month).alias("customers_previous"),
    )
    joined = stepped.filter(F.col("__prev_month") == previous_calendar_month(F.col("invoice_month")))
    return joined.select(
        "invoice_month", "customers_previous", "customers_retained",
        safe_ratio(F.col("customers_retained"), F.col("customers_previous")).alias("retention_rate"),
    )


def customer_retention_monthly(fct: DataFrame) -> DataFrame:
    """Documented retention, ascending by month."""
    return _retention_rows(fct).orderBy("invoice_month")


def customer_retention_as_written(fct: DataFrame) -> DataFrame:
    """Retention as the view computes it: only months whose day-kept step back is a month
    with sales, and only when someone returned."""
    rows = _retention_rows(fct)
    stepped = F.add_months("invoice_month", -1)
    return (
        rows.filter((stepped == F.last_day(stepped)) & (F.col("customers_retained") > 0))
        .orderBy("invoice_month")
    )


def retention_series(fct: DataFrame, mode: str | None = CALENDAR) -> DataFrame:
    """Retention rows in month order for the given mode; report filters never apply."""
    if normalize_mode(mode) == AS_WRITTEN:
        return customer_retention_as_written(fct)
    return customer_retention_monthly(fct)


def latest_retention(fct: DataFrame, mode: str | None = CALENDAR) -> DataFrame:
    """Rate of the newest retention row (which may be older than the newest month)."""
    return retention_series(fct, mode).agg(
        F.max_by("retention_rate", "invoice_month").alias("latest_retention")
    )


def retention_mode_comparison(fct: DataFrame) -> DataFrame:
    """Calendar and as-written rates side by side for every calendar retention month."""
    rows = _retention_rows(fct)
    stepped = F.add_months("invoice_month", -1)
    kept = (stepped == F.last_day(stepped)) & (F.col("customers_retained") > 0)
    return rows.select(
        "invoice_month",
        F.col("retention_rate").alias("calendar_rate"),
        F.when(kept, F.col("retention_rate")).alias("as_written_rate"),
    ).orderBy("invoice_month")
