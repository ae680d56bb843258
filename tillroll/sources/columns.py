"""Header handling for raw invoice-line sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.functions.text import strip_name
from tillroll.schema import REQUIRED_COLUMNS


class MissingColumnsError(ValueError):
    """Raised when a raw source lacks required columns; names all of them."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__("raw input is missing required columns: " + ", ".join(missing))


def normalize_headers(raw: DataFrame) -> DataFrame:
    """Strip white space around column names, as spreadsheet headers are often padded."""
    names = [strip_name(c) for c in raw.columns]
    if names == raw.columns:
        return raw
    return raw.toDF(*names)


def missing_columns(raw: DataFrame) -> list[str]:
    present = {strip_name(c) for c in raw.columns}
    return [c for c in REQUIRED_COLUMNS if c not in present]


def require_columns(raw: DataFrame) -> DataFrame:
    """Normalize headers and fail once, naming every missing required column."""
    missing = missing_columns(raw)
    if missing:
        raise MissingColumnsError(missing)
    return normalize_headers(raw)


def check_required_columns(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """One row per required column with whether the (trimmed) input headers contain it.

    Only the schema is inspected; no data is read.
    """
    present = {strip_name(c) for c in raw.columns}
    schema = T.StructType([
        T.StructField("column_name", T.StringType(), False),
        T.StructField("present", T.BooleanType(), False),
    ])
    return spark.createDataFrame([(c, c in present) for c in REQUIRED_COLUMNS], schema)
