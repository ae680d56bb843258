"""Money arithmetic.

Line revenue is stored as a double, but totals are summed as exact decimals
(four places cover pence times fractional quantities). Decimal sums do not
depend on the order in which executors add partial sums, so totals, ties in
rankings and reconciliations are the same on every run and partition count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(28,4)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money_sum(col: Column | str) -> Column:
    """Exact decimal sum of a double money column; stays decimal for further sums."""
    return F.sum(_c(col).cast(MONEY_TYPE))


def to_money(col: Column | str) -> Column:
    return _c(col).cast(MONEY_TYPE)


def as_double(col: Column | str) -> Column:
    return _c(col).cast("double")


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Floating division that yields null instead of failing on a zero denominator."""
    return F.try_divide(as_double(numerator), as_double(denominator))
