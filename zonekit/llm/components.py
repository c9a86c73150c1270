"""Connected components of a link table, by alternating large and small stars.

Every round rewires links towards the smallest id seen nearby; after a
logarithmic number of rounds each component is a star around its smallest id.
A round is two aggregations joined back to the links, so a node with very many
links is pre-aggregated and its join partition can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonekit.llm.common import staged


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return (both.filter("b > a").join(low, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(low, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", F.col("low").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)`` but the smallest of its component.

    ``component`` is the smallest node reachable.  Self links and links with a
    null end are ignored; an empty table gives an empty result.
    """
    edges = staged(links.filter("a <> b").select("a", "b").distinct(), "links")
    before = None
    while True:
        row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        after = tuple(row)
        if after == before or after[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
        edges = staged(_small_star(_large_star(edges)).distinct(), "links")
