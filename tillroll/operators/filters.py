"""Report filters: whole months and an optional list of countries.

A filter is applied to fact lines before any aggregation, so Spark pushes the
month range and the country list into the Parquet scan; on a fact table stored
partitioned by month the range also prunes partitions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ReportFilter:
    """Selects whole months from `start_date`'s month to `end_date`'s month, both included.

    Any day selects its whole month. `countries` are matched exactly (case and
    spaces matter; a null country never matches); an empty list keeps every
    country. A start in a later month than the end selects nothing; two dates in
    one month select it, whichever comes first. A missing bound is open.
    """

    start_date: dt.date | None = None
    end_date: dt.date | None = None
    countries: tuple[str, ...] = field(default_factory=tuple)

    def __post_init__(self) -> None:
        object.__setattr__(self, "countries", tuple(dict.fromkeys(self.countries or ())))

    def predicate(self, month_col: str = "invoice_month", country_col: str = "country") -> Column:
        month = F.col(month_col)
        cond = F.lit(True)
        if self.start_date is not None:
            cond = cond & (month >= F.lit(self.start_date))
        if self.end_date is not None:
            cond = cond & (month <= F.last_day(F.lit(self.end_date)))
        if self.countries:
            cond = cond & F.col(country_col).isin(list(self.countries))
        return cond

    def without_countries(self) -> "ReportFilter":
        return ReportFilter(self.start_date, self.end_date, ())

    def sql(self, month_col: str = "invoice_month", country_col: str = "country") -> str:
        """The same predicate as SQL text, for checks against other engines."""
        parts = ["TRUE"]
        if self.start_date is not None:
            parts.append(f"{month_col} >= DATE '{self.start_date.isoformat()}'")
        if self.end_date is not None:
            parts.append(f"{month_col} <= last_day(DATE '{self.end_date.isoformat()}')")
        if self.countries:
            names = ", ".join("'" + c.replace("'", "''") + "'" for c in self.countries)
            parts.append(f"{country_col} IN ({names})")
        return " AND ".join(parts)


# Example filter used by the sample jobs: March to November 2022 for the
# United Kingdom and Ireland.
SAMPLE_FILTER = ReportFilter(dt.date(2022, 3, 15), dt.date(2022, 11, 2), ("United Kingdom", "Ireland"))


def filtered_lines(fct: DataFrame, flt: ReportFilter) -> DataFrame:
    """Fact lines inside the filter; columns and repeated rows unchanged."""
    return fct.filter(flt.predicate())


def month_bounds(fct: DataFrame) -> DataFrame:
    """First and last month with lines; one row of nulls on empty input."""
    return fct.agg(F.min("invoice_month").alias("min_month"), F.max("invoice_month").alias("max_month"))


def default_filter_range(fct: DataFrame) -> DataFrame:
    """First day of the first and of the last month with data: a range that keeps every line."""
    b = month_bounds(fct)
    return b.select(
        F.trunc("min_month", "month").alias("start_date"),
        F.trunc("max_month", "month").alias("end_date"),
    )


def country_list(fct: DataFrame) -> DataFrame:
    """Distinct countries, ascending by code point, null last."""
    return fct.select("country").distinct().orderBy(F.col("country").asc_nulls_last())
