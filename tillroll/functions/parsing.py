"""Lenient parsing of raw invoice values into typed values.

Raw lines arrive either as text (an export) or already typed by a spreadsheet
reader. Every parser accepts both and maps anything it cannot read to null, so
one bad cell never fails a job; cleaning then drops or quarantines the row.

The expressions are kept small on purpose: Catalyst inlines them into every
filter and projection that uses a parsed value, so a parser that is cheap to
evaluate twice beats a clever one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.text import strip_whitespace

# Accepted invoice date texts: ISO date and time with a space or a T,
# and the month-first spreadsheet form M/d/yyyy H:mm.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"
MONTH_FIRST_DATETIME_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}\z"
# A plain decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# The characters such a number is made of. A text of only these characters that
# the double parser accepts is exactly a decimal number as above; the check
# rules out the parser's other forms (NaN, Infinity, hex, d/f suffixes).
DECIMAL_NUMBER_CHARS = "0123456789+-.eE"


def _by_format(text: Column, date_format: str) -> Column:
    """The time without zone that `text` holds in a format such as `dd/MM/yyyy HH:mm`, else null."""
    # Read as UTC, so that no time falls into a gap of the session's time zone.
    instant = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{date_format} X"))
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant.cast("timestamp")),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def parse_timestamp(col: Column, dtype: T.DataType, date_formats: Sequence[str] | None = None) -> Column:
    """Invoice time without zone, from text in an accepted format or from a typed value.

    `date_formats` lists datetime patterns to accept in place of the usual forms;
    the first that fits counts. Impossible dates and times (Feb 30, 24:00,
    second 60) give null.
    """
    if isinstance(dtype, T.TimestampNTZType):
        return col
    if isinstance(dtype, (T.TimestampType, T.DateType)):
        return col.cast("timestamp_ntz")
    text = col.cast("string")
    if date_formats is not None:
        return F.coalesce(F.lit(None).cast("timestamp_ntz"), *[_by_format(text, f) for f in date_formats])
    month, day, year, hour, minute = (F.split(text, "[/ :]")[i].try_cast("int") for i in range(5))
    month_first = F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))
    return (
        F.when(text.rlike(ISO_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))
        .when(text.rlike(MONTH_FIRST_DATETIME_PATTERN), month_first)
    )


def finite(x: Column) -> Column:
    """Null for NaN and infinities, the value otherwise."""
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def parse_number(col: Column, dtype: T.DataType) -> Column:
    """A finite double from a decimal text (white space allowed around it) or a typed number."""
    if isinstance(dtype, T.NumericType):
        return finite(col.cast("double"))
    text = strip_whitespace(col)
    return decimal_value(text, text.try_cast("double"))


def number_text(col: Column, dtype: T.DataType) -> Column:
    """First step of `parse_number`: the trimmed text (or the typed value as a double)."""
    return col.cast("double") if isinstance(dtype, T.NumericType) else strip_whitespace(col)


def decimal_value(text: Column, value: Column) -> Column:
    """Second step of `parse_number`: `value` (the text cast to double) when the text is a
    finite decimal number, else null. For typed input pass the double as both arguments."""
    if text is value:
        return finite(value)
    is_decimal = F.translate(text, DECIMAL_NUMBER_CHARS, "") == F.lit("")
    return F.when(is_decimal & (F.abs(value) < F.lit(float("inf"))), value)
