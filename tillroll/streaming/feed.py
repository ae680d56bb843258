"""Invoice lines delivered by the point-of-sale feed.

Each delivery carries one invoice line, identified by its trimmed invoice
number and `line_no`, plus a `seq` that grows with arrival. A line can be
delivered again unchanged or with corrected values; its current version is its
delivery with the greatest `seq`. The current version is cleaned with the same
rules as exported lines; a line whose current version fails them has no fact
row, even if an earlier version passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import fact_columns, parse_lines
from tillroll.schema import FACT_COLUMNS

LINE_KEY = ("invoice_no", "line_no")
FEED_FACT_COLUMNS = ("invoice_no", "line_no", *FACT_COLUMNS[1:], "seq")
# Stored per current version: fact columns, the version's seq and arrival, and whether it passes cleaning.
VERSION_COLUMNS = (*FEED_FACT_COLUMNS, "arrived_at", "passes")


def deliveries(arrivals: DataFrame) -> DataFrame:
    """Every delivery parsed into fact columns, with its line key, `seq`, arrival and `passes`."""
    parsed = parse_lines(arrivals)
    # A rejected delivery has no numbers, so that one beyond 32 bits can't stop the feed.
    passes = F.col("_reason").isNull()
    parsed = parsed.withColumns({c: F.when(passes, F.col(c)) for c in ("_quantity", "_customer_id")})
    return parsed.select(
        *fact_columns(),
        F.col("line_no"),
        F.col("seq"),
        F.col("arrived_at"),
        F.col("_reason").isNull().alias("passes"),
    ).select(*VERSION_COLUMNS)


def current_versions(versions: DataFrame) -> DataFrame:
    """The delivery with the greatest `seq` of each line (map-side combined before the shuffle)."""
    latest = versions.groupBy(*LINE_KEY).agg(
        F.max_by(F.struct(*[c for c in VERSION_COLUMNS if c not in LINE_KEY]), "seq").alias("v")
    )
    return latest.select(*LINE_KEY, "v.*").select(*VERSION_COLUMNS)


def current_fact_lines(arrivals: DataFrame) -> DataFrame:
    """Fact rows of the lines whose current version passes cleaning, with `line_no` and `seq`."""
    return current_versions(deliveries(arrivals)).filter("passes").select(*FEED_FACT_COLUMNS)
