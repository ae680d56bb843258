"""Display text for headline KPIs.

Rounding is to nearest with exact binary ties to even (18.625 shows as
18.62), which is how the number formatter rounds doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"


def _or_na(value: Column, text: Column) -> Column:
    return F.when(value.isNull(), F.lit(NOT_AVAILABLE)).otherwise(text)


def pounds_whole(value: Column) -> Column:
    """£1,234"""
    return _or_na(value, F.concat(F.lit("£"), F.format_number(value, 0)))


def pounds_pence(value: Column) -> Column:
    """£1,234.56"""
    return _or_na(value, F.concat(F.lit("£"), F.format_number(value, 2)))


def percent_one_decimal(fraction: Column) -> Column:
    """12.3% for a fraction of 0.123."""
    return _or_na(fraction, F.concat(F.format_number(fraction * 100, 1), F.lit("%")))
