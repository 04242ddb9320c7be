"""Connected components of a graph of links, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored


def _star(links: DataFrame) -> DataFrame:
    """Point every neighbour of a node, and the node itself, to the node's smallest neighbour."""
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return links.join(smallest, "a")


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as (node, component).

    ``links`` has columns a and b. Each round joins links with their nodes' smallest neighbours, so
    a node with very many links is never gathered in one place; rounds grow with the logarithm of
    the longest chain.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        both = links.union(links.select("b", "a"))
        large = _star(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = _star(large)
        links = stored(small.select("a", F.col("low").alias("b")).union(small.select(F.col("b"), F.col("low")))
                       .where("a != b").distinct())
