"""Cleaning raw invoice lines into fact rows.

One narrow, shuffle-free pass: parse and trim every raw value, name the first
rule a line breaks, and either project it to the fact schema or send it to
quarantine. The same parse feeds the fact table, the quarantine table, the row
counts and the data-quality reports, so they always agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.parsing import (
    DECIMAL_NUMBER_PATTERN,
    ISO_DATETIME_PATTERN,
    MONTH_FIRST_DATETIME_PATTERN,
    decimal_value,
    number_text,
    parse_timestamp,
)
from tillroll.functions.text import WHITESPACE, strip_whitespace
from tillroll.schema import FACT_COLUMNS, REQUIRED_COLUMNS
from tillroll.sources.columns import require_columns

# Rules in the order they are checked; a dropped line is tagged with the first it breaks.
REJECT_REASONS = (
    "missing_invoice",
    "bad_date",
    "missing_stock_code",
    "bad_quantity",
    "bad_price",
    "missing_customer",
    "cancellation",
    "non_positive_quantity",
    "non_positive_price",
)



def is_cancellation(invoice: Column) -> Column:
    """A trimmed invoice number starting with C or c marks a cancellation."""
    return invoice.startswith("C") | invoice.startswith("c")


def rejection_reason() -> Column:
    """First broken rule of a parsed line, null when the line is valid."""
    return (
        F.when(F.col("_invoice_no").isNull(), "missing_invoice")
        .when(F.col("_invoice_timestamp").isNull(), "bad_date")
        .when(F.col("_stock_code").isNull(), "missing_stock_code")
        .when(F.col("_quantity").isNull(), "bad_quantity")
        .when(F.col("_unit_price").isNull(), "bad_price")
        .when(F.col("_customer_id").isNull(), "missing_customer")
        .when(is_cancellation(F.col("_invoice_no")), "cancellation")
        .when(F.col("_quantity") <= 0, "non_positive_quantity")
        .when(F.col("_unit_price") <= 0, "non_positive_price")
    )


def parse_lines(raw: DataFrame, missing_text: str | None = None,
                date_formats: Sequence[str] | None = None) -> DataFrame:
    """Raw columns unchanged, plus parsed `_`-prefixed values and `_reason`.

    Text columns are trimmed of white space; dates, quantities, prices and
    customer numbers are parsed leniently (see `tillroll.functions.parsing`).
    `date_formats` replaces the accepted date forms. `missing_text`, when given, replaces missing text values
    before the checks (a string such as "nan" reproduces exports that wrote
    missing cells as text).
    """
    raw = require_columns(raw)
    types = {f.name: f.dataType for f in raw.schema.fields}

    def text(name: str) -> Column:
        value = strip_whitespace(name)
        return F.coalesce(value, F.lit(missing_text)) if missing_text is not None else value

    # Step 1, a projection: trim every text once and cast the number texts once.
    numbers = ("Quantity", "UnitPrice", "CustomerID")
    typed = {n: isinstance(types[n], T.NumericType) for n in numbers}
    prepared = raw.select(
        "*",
        text("InvoiceNo").alias("_invoice_no"),
        text("StockCode").alias("_stock_code"),
        text("Description").alias("_description"),
        text("Country").alias("_country"),
        parse_timestamp(F.col("InvoiceDate"), types["InvoiceDate"], date_formats).alias("_invoice_timestamp"),
        *[number_text(F.col(n), types[n]).alias(f"_t_{n}") for n in numbers],
        *[F.col(f"_t_{n}").try_cast("double").alias(f"_v_{n}") for n in numbers if not typed[n]],
    )

    def number(n: str) -> Column:
        t = F.col(f"_t_{n}")
        return decimal_value(t, t) if typed[n] else decimal_value(t, F.col(f"_v_{n}"))

    quantity, customer = number("Quantity"), number("CustomerID")
    checked = F.struct(
        quantity.alias("_quantity"),
        number("UnitPrice").alias("_unit_price"),
        customer.alias("_customer_id"),
    )
    # Step 2, a generator: the checked numbers become columns that later filters
    # and projections refer to, so no parse step is inlined and repeated there.
    helpers = [f"_t_{n}" for n in numbers] + [f"_v_{n}" for n in numbers if not typed[n]]
    parsed = prepared.select("*", F.inline(F.array(checked))).drop(*helpers)
    return parsed.withColumn("_reason", rejection_reason())


def fact_columns() -> list[Column]:
    """Project parsed values to the fact schema, in fact column order."""
    return [
        F.col("_invoice_no").alias("invoice_no"),
        F.col("_stock_code").alias("stock_code"),
        F.col("_description").alias("description"),
        F.bround(F.col("_quantity"), 0).cast("int").alias("quantity"),
        F.col("_invoice_timestamp").alias("invoice_timestamp"),
        F.last_day(F.col("_invoice_timestamp")).alias("invoice_month"),
        F.col("_unit_price").alias("unit_price"),
        (F.col("_quantity") * F.col("_unit_price")).alias("line_revenue"),
        F.col("_customer_id").cast("int").alias("customer_id"),
        F.col("_country").alias("country"),
    ]


def clean_parsed(parsed: DataFrame, *extra: str | Column) -> DataFrame:
    """Valid parsed lines as fact rows, with optional extra columns after the fact columns."""
    return parsed.filter(F.col("_reason").isNull()).select(*fact_columns(), *extra)


def clean_transactions(raw: DataFrame, missing_text: str | None = None,
                       date_formats: Sequence[str] | None = None) -> DataFrame:
    """Typed, valid fact rows: line revenue from the unrounded quantity, month-end month.

    A quantity or customer number beyond a 32-bit integer fails the job with an
    overflow error, since dropping the line would lower every metric unnoticed.
    Repeated lines are kept; lineage columns such as `source_file` are dropped.
    Works on text exports and on typed spreadsheet reads alike. `date_formats`, such
    as `["dd/MM/yyyy HH:mm"]`, is for exports that write dates in other forms.
    """
    return clean_parsed(parse_lines(raw, missing_text, date_formats))


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Every raw line cleaning drops, with all raw columns unchanged and the first broken rule."""
    parsed = parse_lines(raw)
    return parsed.filter(F.col("_reason").isNotNull()).select(*[F.col(f"`{c}`") for c in raw.columns], F.col("_reason").alias("reason"))


def rejection_counts(rejected: DataFrame) -> DataFrame:
    """Rejected lines per reason."""
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


def row_counts(raw: DataFrame) -> DataFrame:
    """Raw lines and lines kept by cleaning, counted in one pass."""
    parsed = parse_lines(raw)
    return parsed.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("_reason").isNull()).alias("clean_rows"),
    )


# ---------------------------------------------------------------------------
# The same rules in DuckDB SQL, used by the test-suite as an independent check.
# ---------------------------------------------------------------------------

_WS_SQL = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)
_ISO = ISO_DATETIME_PATTERN
_MDY = MONTH_FIRST_DATETIME_PATTERN
_NUM = DECIMAL_NUMBER_PATTERN


def _text_number_sql(col: str) -> str:
    t = f"trim(CAST({col} AS VARCHAR), {_WS_SQL})"
    return (f"(CASE WHEN isfinite(CASE WHEN regexp_matches({t}, '{_NUM}') THEN TRY_CAST({t} AS DOUBLE) END) "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def _typed_number_sql(col: str) -> str:
    return f"(CASE WHEN isfinite(CAST({col} AS DOUBLE)) THEN CAST({col} AS DOUBLE) END)"


def _text_timestamp_sql(col: str) -> str:
    def part(i: int) -> str:
        return f"TRY_CAST(string_split(regexp_replace({col}, '[/ :]', '|', 'g'), '|')[{i}] AS INTEGER)"
    mdy = (f"TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:00', {part(3)}, {part(1)}, {part(2)}, "
           f"{part(4)}, {part(5)}) AS TIMESTAMP)")
    return (f"(CASE WHEN regexp_matches({col}, '{_ISO}') AND TRY_CAST(substr({col}, 12, 2) AS INTEGER) < 24 "
            f"AND TRY_CAST(substr({col}, 18, 2) AS INTEGER) < 60 "
            f"THEN TRY_CAST(replace({col}, 'T', ' ') AS TIMESTAMP) "
            f"WHEN regexp_matches({col}, '{_MDY}') AND {part(4)} < 24 AND {part(5)} < 60 THEN {mdy} END)")


def _parsed_lines_sql(source: str, typed: bool) -> str:
    number = _typed_number_sql if typed else _text_number_sql
    timestamp = "CAST(InvoiceDate AS TIMESTAMP)" if typed else _text_timestamp_sql("InvoiceDate")
    return f"""
WITH t AS (
    SELECT src.*,
        trim(CAST(InvoiceNo AS VARCHAR), {_WS_SQL}) AS _invoice_no,
        trim(CAST(StockCode AS VARCHAR), {_WS_SQL}) AS _stock_code,
        trim(CAST(Description AS VARCHAR), {_WS_SQL}) AS _description,
        trim(CAST(Country AS VARCHAR), {_WS_SQL}) AS _country,
        {timestamp} AS _invoice_timestamp,
        {number('Quantity')} AS _q,
        {number('UnitPrice')} AS _unit_price,
        {number('CustomerID')} AS _c
    FROM {source} src
), p AS (
    SELECT * EXCLUDE (_q, _c),
        _q AS _quantity,
        _c AS _customer_id
    FROM t
)
SELECT *,
    CASE
        WHEN _invoice_no IS NULL THEN 'missing_invoice'
        WHEN _invoice_timestamp IS NULL THEN 'bad_date'
        WHEN _stock_code IS NULL THEN 'missing_stock_code'
        WHEN _quantity IS NULL THEN 'bad_quantity'
        WHEN _unit_price IS NULL THEN 'bad_price'
        WHEN _customer_id IS NULL THEN 'missing_customer'
        WHEN left(_invoice_no, 1) IN ('C', 'c') THEN 'cancellation'
        WHEN _quantity <= 0 THEN 'non_positive_quantity'
        WHEN _unit_price <= 0 THEN 'non_positive_price'
    END AS _reason
FROM p
"""


FACT_PROJECTION_SQL = """
    _invoice_no AS invoice_no,
    _stock_code AS stock_code,
    _description AS description,
    CAST(round_even(_quantity, 0) AS INTEGER) AS quantity,
    _invoice_timestamp AS invoice_timestamp,
    CAST(last_day(_invoice_timestamp) AS DATE) AS invoice_month,
    _unit_price AS unit_price,
    _quantity * _unit_price AS line_revenue,
    CAST(trunc(_customer_id) AS INTEGER) AS customer_id,
    _country AS country"""

PARSED_RETAIL_LINES_SQL = _parsed_lines_sql("retail_lines", typed=False)
PARSED_WORKBOOK_LINES_SQL = _parsed_lines_sql("workbook_lines", typed=True)

CLEAN_RETAIL_LINES_SQL = (
    f"SELECT {FACT_PROJECTION_SQL}\nFROM ({PARSED_RETAIL_LINES_SQL}) parsed WHERE _reason IS NULL"
)
CLEAN_WORKBOOK_LINES_SQL = (
    f"SELECT {FACT_PROJECTION_SQL}\nFROM ({PARSED_WORKBOOK_LINES_SQL}) parsed WHERE _reason IS NULL"
)
REJECTED_RETAIL_LINES_SQL = f"""
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       source_file, source_row, _reason AS reason
FROM ({PARSED_RETAIL_LINES_SQL}) parsed WHERE _reason IS NOT NULL
"""
RETAIL_ROW_COUNTS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(*) FILTER (WHERE _reason IS NULL) AS BIGINT) AS clean_rows
FROM ({PARSED_RETAIL_LINES_SQL}) parsed
"""
REJECTION_COUNTS_SQL = f"""
SELECT _reason AS reason, count(*) AS lines
FROM ({PARSED_RETAIL_LINES_SQL}) parsed WHERE _reason IS NOT NULL GROUP BY 1
"""
REQUIRED_COLUMNS_SQL = (
    "SELECT r.column_name, r.column_name IN "
    f"(SELECT trim(column_name, {_WS_SQL}) FROM (DESCRIBE retail_lines)) AS present\n"
    "FROM (VALUES " + ", ".join(f"('{c}')" for c in REQUIRED_COLUMNS) + ") r(column_name)"
)

__all__ = [
    "FACT_COLUMNS", "REJECT_REASONS", "clean_parsed", "clean_transactions", "fact_columns",
    "is_cancellation", "parse_lines", "rejected_lines", "rejection_counts", "row_counts",
]
