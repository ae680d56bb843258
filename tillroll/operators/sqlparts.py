"""Shared pieces of the DuckDB SQL that restates each query for independent checks."""

from __future__ import annotations

from tillroll.operators.cleaning import (
    CLEAN_RETAIL_LINES_SQL,
    CLEAN_WORKBOOK_LINES_SQL,
    PARSED_RETAIL_LINES_SQL,
)
from tillroll.operators.filters import SAMPLE_FILTER

# Common table expression `fct`: the clean fact lines of the text export.
WITH_FACT = f"WITH fct AS ({CLEAN_RETAIL_LINES_SQL})"
# `fct` restricted to the sample report filter, and to its months only.
WITH_FILTERED = f"{WITH_FACT}, lines AS (SELECT * FROM fct WHERE {SAMPLE_FILTER.sql()})"
WITH_FILTERED_ALL_COUNTRIES = (
    f"{WITH_FACT}, lines AS (SELECT * FROM fct WHERE {SAMPLE_FILTER.without_countries().sql()})"
)
# Parsed raw lines with their rejection reason.
WITH_PARSED = f"WITH p AS ({PARSED_RETAIL_LINES_SQL})"


def money(expr: str) -> str:
    """Exact decimal money value, as the Spark side sums it."""
    return f"CAST({expr} AS DECIMAL(18,4))"


def money_total(expr: str) -> str:
    """Exact sum of a double money expression, returned as a double."""
    return f"CAST(sum({money(expr)}) AS DOUBLE)"


__all__ = [
    "CLEAN_RETAIL_LINES_SQL", "CLEAN_WORKBOOK_LINES_SQL", "WITH_FACT", "WITH_FILTERED",
    "WITH_FILTERED_ALL_COUNTRIES", "WITH_PARSED", "money", "money_total",
]
