"""Column names and types of the raw lines and of the fact table."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight columns every raw invoice-line source must provide.
REQUIRED_COLUMNS = (
    "InvoiceNo", "StockCode", "Description", "Quantity",
    "InvoiceDate", "UnitPrice", "CustomerID", "Country",
)

# Fact table: one row per valid invoice line, in this column order.
FACT_SCHEMA = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoice_timestamp", T.TimestampNTZType()),
    T.StructField("invoice_month", T.DateType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("line_revenue", T.DoubleType()),
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("country", T.StringType()),
])
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)

# Names under which the warehouse stores its two tables.
RAW_TABLE = "raw_invoice_lines"
FACT_TABLE = "fct_transactions"
