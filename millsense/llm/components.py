"""Connected components of an edge table, without gathering links in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millsense.llm.tables import stored


def _settled(links: DataFrame) -> bool:
    """Whether every node is either the end ``b`` of links or has a single one, as its ``a``."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1))
    )
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not nodes.agg(F.count_if((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("down") == 1)))).first()[0]


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has an edge in ``edges(a, b)``.

    ``component`` is the smallest node reachable. Each pass points the larger
    neighbours of every node at its smallest neighbour, then does the same for
    the smaller ones; the edges turn into stars around the smallest node of
    each component after a number of passes that grows with the logarithm of
    the longest chain. Links that are stars from the start need no pass. Both
    steps group with partial aggregation. The smallest neighbours are written
    before they are joined: only a join whose two sides are plain shuffles lets
    Spark split a node with very many links.
    """
    stars = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    while not _settled(stars):
        both = stars.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            stars.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
        low = stored(_smallest_neighbour(both), "smallest")
        outward = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        outward = stored(outward.distinct(), "outward-links")
        low = stored(_smallest_neighbour(outward), "smallest")
        inward = outward.join(low, "u").where("v <> low").select(F.col("v").alias("a"), F.col("low").alias("b"))
        stars = stored(inward.union(low.select(F.col("u").alias("a"), F.col("low").alias("b"))).distinct(), "links")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
