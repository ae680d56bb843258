"""The nine metric views over stored monthly summaries that follow a fact table as it changes.

Each month's lines are summed up once, by order, by product and by country. Every
metric view is computed from the smallest of these summaries that holds its
columns, never from the lines. When the fact table changes, only the months that
changed are summed up again. Totals are exact decimals, so the views equal those
over all lines to the last digit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillroll.functions.money import MONEY_TYPE, money_sum
from tillroll.operators.retention import CALENDAR, retention_series
from tillroll.plans.views import METRIC_VIEWS
from tillroll.schema import FACT_SCHEMA
from tillroll.sources.month_table import MONTH, MonthTable, newest_listing, next_listing

SUMMARY_KEYS = {
    "orders": ("invoice_no", "customer_id"),
    "products": ("stock_code", "description"),
    "countries": ("country",),
}
# Views over anything but orders.
VIEW_SUMMARIES = {
    "mrr_monthly": "countries",
    "revenue_by_country_monthly": "countries",
    "top_products_by_revenue": "products",
}
LISTING_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()),
    *[T.StructField(name, T.StringType()) for name in ("lines", *SUMMARY_KEYS)],
    T.StructField("refresh", T.IntegerType()),
])


@dataclass(frozen=True)
class KeptMetrics:
    """Metrics of the clean lines in `lines`, kept at `location`, a folder that every executor can reach."""

    lines: MonthTable
    location: str

    def _summary(self, name: str) -> MonthTable:
        fields = [FACT_SCHEMA[c] for c in (*SUMMARY_KEYS[name], MONTH)]
        # Revenue keeps its column name, so the metric functions take a summary in place of lines.
        revenue = T.StructField("line_revenue", T.DecimalType(28, 4))
        return MonthTable(self.lines.spark, f"{self.location}/{name}", T.StructType([*fields, revenue]))

    def _listing(self) -> dict:
        """For each month: the folder of lines it was computed from, and those of its summaries. One row a month."""
        number = newest_listing(self.lines.spark, self.location)
        if not number:
            return {}
        listing = self.lines.spark.read.schema(LISTING_SCHEMA).json(f"{self.location}/listings/number={number}")
        return {row["month"]: row for row in listing.collect()}

    def refresh(self) -> list:
        """Sum up the months whose lines changed since the last refresh; returns them, removed months included.

        All summaries are published together at the end: a refresh that stops
        leaves the earlier metrics whole, and of two at once the second fails.
        """
        target = next_listing(self.lines.spark, self.location)
        known, current = self._listing(), self.lines.months()
        changed = {month: folder for month, folder in current.items()
                   if month not in known or known[month]["lines"] != folder}
        removed = [month for month in known if month not in current]
        if not changed and not removed:
            return []
        folders = {}
        if changed:
            lines = self.lines.read_folders(changed)
            for name, keys in SUMMARY_KEYS.items():
                totals = lines.groupBy(*keys, MONTH).agg(money_sum("line_revenue").cast(MONEY_TYPE).alias("line_revenue"))
                folders[name] = self._summary(name).stage(totals).folders
        refresh = int(target.rsplit("=", 1)[1])
        rows = [tuple(known[month]) for month in current if month not in changed]
        rows += [(month, folder, *[folders[name][month] for name in SUMMARY_KEYS], refresh)
                 for month, folder in changed.items()]
        self.lines.spark.createDataFrame(rows, LISTING_SCHEMA).coalesce(1).write.json(target)
        return [*changed, *removed]

    def refreshed_months(self) -> DataFrame:
        """(invoice_month, refresh): the refresh that last summed up each month."""
        rows = [(month, row["refresh"]) for month, row in self._listing().items()]
        return self.lines.spark.createDataFrame(rows, f"{MONTH} date, refresh int")

    def metric(self, view: str, retention_mode: str | None = CALENDAR) -> DataFrame:
        """One of the nine metric views as of the last refresh; before the first one it is that of no lines."""
        return self._view(view, self._listing(), retention_mode)

    def _view(self, view: str, listing: dict, retention_mode: str | None) -> DataFrame:
        name = VIEW_SUMMARIES.get(view, "orders")
        summary = self._summary(name).read_folders({month: row[name] for month, row in listing.items()})
        if view == "customer_retention_monthly":
            return retention_series(summary, retention_mode)
        return METRIC_VIEWS[view](summary)

    def register(self, retention_mode: str | None = CALENDAR) -> list[str]:
        """Create or replace session views of all nine metrics as of one refresh; call it again after the next."""
        listing = self._listing()
        for view in METRIC_VIEWS:
            self._view(view, listing, retention_mode).createOrReplaceTempView(view)
        return list(METRIC_VIEWS)
