"""Judging captured URLs by the block lists that were in force when they were fetched.

List changes (pattern, when, added or removed) become validity intervals. A
capture matches the intervals of its host, of the host's parent domains, and of
its path's folders. To find those in force at its fetch time, intervals are filed
under each month they touch, so a capture meets only the entries of one pattern
and month, however long a list's history is. All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

HOST = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
PATH = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//[^/?#]*/([^?#]*)"


def normal_pattern(pattern: Column) -> Column:
    """A list entry as `host` or `host/folder`: no scheme, wildcard, trailing slash or upper-case host."""
    bare = F.regexp_replace(F.trim(pattern), r"^[a-zA-Z][a-zA-Z0-9+.-]*://|^\*\.|/+$", "")
    host = F.regexp_extract(bare, "^[^/]*", 0)
    return F.concat(F.lower(F.regexp_replace(host, r"^\*\.|\.$", "")), F.substring(bare, F.length(host) + 1, F.length(bare)))


def url_patterns(url: Column) -> Column:
    """Every pattern that covers `url`: its host, the host's parent domains, and its host with each leading folder."""
    labels = F.split(F.regexp_replace(F.lower(F.regexp_extract(url, HOST, 1)), r"\.$", ""), r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    folders = F.array_remove(F.split(F.regexp_extract(url, PATH, 1), "/+"), "")
    prefixes = F.transform(
        folders, lambda _, i: F.concat_ws("/", F.array_join(labels, "."), F.array_join(F.slice(folders, 1, i + 1), "/"))
    )
    return F.array_remove(F.array_distinct(F.concat(domains, prefixes)), "")


def list_intervals(changes: DataFrame) -> DataFrame:
    """(list_name, pattern, valid_from, valid_to) from `changes` (list_name, pattern, changed_at, listed).

    An entry holds from the change that lists it until the next change of the same
    pattern on the same list, exclusive; valid_to is null while it is listed.
    Changes without a pattern or a time are ignored; of changes at the same time a
    removal wins; listing an entry again prolongs it.
    """
    known = changes.select(
        "list_name", normal_pattern(F.col("pattern")).alias("pattern"), "changed_at", F.coalesce("listed", F.lit(True)).alias("listed")
    ).filter("pattern <> '' AND changed_at IS NOT NULL")
    states = known.groupBy("list_name", "pattern", "changed_at").agg(F.min("listed").alias("listed"))
    history = Window.partitionBy("list_name", "pattern").orderBy("changed_at")
    return states.select(
        "list_name", "pattern", F.col("changed_at").alias("valid_from"), F.lead("changed_at").over(history).alias("valid_to"), "listed"
    ).filter("listed").drop("listed")


def judge_urls(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """`captures` (url, fetched_at, any more columns) with `blocked` and `blocked_by`.

    blocked_by holds "list: pattern" for each entry in force at the fetch time,
    sorted. Each input row gives one row. A capture without a URL, a host or a fetch
    time is not blocked; repeated captures are judged alike. Input columns named
    `blocked` or `blocked_by` are replaced.
    """
    month = F.col("month")
    fetches = captures.select("url", "fetched_at").filter("url IS NOT NULL AND fetched_at IS NOT NULL").distinct()
    span = fetches.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    from_month = F.greatest(F.trunc("valid_from", "month"), F.trunc(F.lit(span[0]), "month"))
    to_month = F.least(F.trunc(F.coalesce("valid_to", F.lit(span[1])), "month"), F.trunc(F.lit(span[1]), "month"))
    intervals = (
        list_intervals(changes)
        .withColumn("first_month", from_month).withColumn("last_month", to_month).filter("first_month <= last_month")
        .select("list_name", "pattern", "valid_from", "valid_to",
                F.explode(F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    )
    asked = fetches.select("url", "fetched_at", F.trunc("fetched_at", "month").alias("month"),
                           F.explode(url_patterns(F.col("url"))).alias("pattern"))
    in_force = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    found = (
        asked.join(intervals, ["pattern", "month"]).filter(in_force & month.isNotNull())
        .groupBy(F.col("url").alias("found_url"), F.col("fetched_at").alias("found_at"))
        .agg(F.sort_array(F.collect_set(F.concat_ws(": ", "list_name", "pattern"))).alias("found_entries"))
    )
    own = [captures[f"`{c}`"] for c in captures.columns if c.lower() not in ("blocked", "blocked_by")]
    entries = F.coalesce(found["found_entries"], F.array().cast("array<string>"))
    return captures.join(
        found, (captures["url"] == found["found_url"]) & (captures["fetched_at"] == found["found_at"]), "left"
    ).select(*own, (F.size(entries) > 0).alias("blocked"), entries.alias("blocked_by"))
