"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of `links` (a, b); component is the smallest node reachable.

    Alternates two steps until nothing changes (Kiveris et al., 2014): each node
    hands its larger neighbours, then its smaller ones, to the smallest node it
    knows. The number of steps grows with the logarithm of the longest path. Each
    step keeps one row per link, aggregated before it is shuffled, and is written
    to the shared folder.
    """
    links = stored(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("smallest"))
        larger = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
        down = larger.filter("a <> b").distinct()
        lowest = down.groupBy("a").agg(F.min("b").alias("lowest"))
        linked = down.join(lowest, "a").select(F.when(F.col("b") == F.col("lowest"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                               F.col("lowest").alias("b"))
        links = stored(linked.distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = now
