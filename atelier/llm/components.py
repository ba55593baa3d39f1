"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.llm.common import saved


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Tie the larger (or smaller) neighbours of each node to its smallest neighbour."""
    both = edges.select("a", "b").union(edges.select("b", "a")) if large else edges
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m")).withColumnRenamed("a", "_a")
    tied = both.join(least, F.col("a") == F.col("_a"))
    if large:
        out = tied.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = tied.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("_a", "m"))
    return out.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for every node of ``edges`` (columns ``a`` and ``b``).

    No neighbourhood is collected: a node with very many links costs a minimum
    and a join. The number of rounds grows with the logarithm of the longest path.
    """
    oriented = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = saved(edges.where("a != b").select(*oriented).distinct(), "links")
    mark = None
    while True:
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if tuple(found) == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        mark = tuple(found)
        edges = saved(_star(_star(edges, large=True), large=False), "links")
