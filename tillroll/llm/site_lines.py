"""Boilerplate lines by how often they occur on the pages of their own site.

A line is boilerplate on a site when more than a given share of the site's pages
hold it. Lines are compared by a 64-bit hash of their text in lower case without
outer white space; blank lines do not count. All of it is DataFrame functions.

Each site keeps the hashes of its boilerplate lines as one array. The array is
bounded: a page holds its distinct lines once, so at most (lines per page /
share) lines can exceed the share, however many pages there are. The table of
arrays is stored first. Spark then knows its size and sends it to all executors
if it is small, or else joins by site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import free_name, stored

BLANKS = " \t\r\x0b\x0c\xa0"


def line_key(line: Column) -> Column:
    return F.xxhash64(F.lower(F.btrim(line, F.lit(BLANKS))))


def lines_of(text: Column | str) -> Column:
    return F.split(text, "\n")


def is_blank(line: Column) -> Column:
    return F.btrim(line, F.lit(BLANKS)) == ""


def frequent_lines(docs: DataFrame, site: str, max_share: float, min_pages: int) -> DataFrame:
    """(line_site, line_keys): hashes of the lines on more than `max_share` of a site's pages and on `min_pages` or more.

    Pages are rows with a text; rows without a site form a site of their own.
    """
    pages = docs.filter(F.col("text").isNotNull()).select(F.col(site).alias("line_site"), "text")
    keys = F.array_distinct(F.transform(F.filter(lines_of("text"), lambda line: ~is_blank(line)), line_key))
    counts = pages.select("line_site", F.explode(keys).alias("key")).groupBy("line_site", "key").count()
    totals = pages.groupBy("line_site").agg(F.count("*").alias("pages"))
    often = counts.filter(F.col("count") >= min_pages).join(totals.withColumnRenamed("line_site", "site"),
                                                           F.expr("line_site <=> site"))
    return stored(
        often.filter(F.col("count") > max_share * F.col("pages")).groupBy("line_site").agg(F.collect_set("key").alias("line_keys")),
        "frequent-lines",
    )


def drop_boilerplate_lines(
    docs: DataFrame, site: str = "source", max_share: float = 0.01, min_pages: int = 5
) -> DataFrame:
    """`docs` without its sites' boilerplate lines; the other lines keep their order.

    Needs `text` and the `site` column. Returns all columns, with `text` and, where
    present, `n_chars` (its length) brought up to date, and `n_dropped_lines` added
    or replaced. Null texts stay null; a text of boilerplate alone becomes empty.
    A line that is repeated within a page counts once for that page; repeated rows
    count as pages of their own. Lines on fewer than `min_pages` pages always stay,
    so small sites lose nothing.
    """
    frequent = frequent_lines(docs, site, max_share, min_pages)
    keys, before, kept = frequent["line_keys"], free_name(docs, "lines"), free_name(docs, "kept_lines")
    lines = lines_of(docs["text"])
    joined = docs.join(frequent, docs[site].eqNullSafe(frequent["line_site"]), "left").select(
        *[docs[f"`{c}`"] for c in docs.columns],
        lines.alias(before),
        F.when(keys.isNull(), lines)
        .otherwise(F.filter(lines, lambda line: is_blank(line) | ~F.array_contains(keys, line_key(line))))
        .alias(kept),
    )
    cleaned = joined.withColumn("text", F.array_join(kept, "\n"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.withColumn("n_dropped_lines", F.coalesce(F.size(before) - F.size(kept), F.lit(0))).drop(before, kept)
