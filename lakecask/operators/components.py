"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import checkpoint


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component): for each node with a link, the least node it reaches.

    Every round hangs the greater neighbours of each node on its least neighbour, then
    does the same with the smaller ones, until each component is a star around its least
    node. The number of rounds grows with the logarithm of the longest path. A node with
    very many links is summed up before the shuffle, and the joins can split its rows.
    Links with a null end are ignored.
    """
    down = lambda df: df.where(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges = checkpoint(down(links.select(F.col(a).alias("u"), F.col(b).alias("v"))))
    before = None
    while (now := _summary(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = down(both.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = checkpoint(down(small.unionByName(least.select("u", F.col("m").alias("v")))))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _summary(edges: DataFrame) -> tuple:
    """Number of edges and a sum of their hashes, equal only for equal sets of edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
