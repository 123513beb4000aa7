"""Connected components of a graph that no task and no driver has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starspark.llm.documents import materialized


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each node ``a`` with its smallest neighbour, or itself if that is smaller."""
    return edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.join(_to_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = _to_smallest(edges)
    others = edges.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.unionAll(smallest.select("a", F.col("m").alias("b"))).distinct()


def _only_stars(edges: DataFrame) -> bool:
    """Whether each node either hangs on one smaller node or has others hanging on it, never both."""
    ends = edges.selectExpr("a AS node", "1 AS hangs").unionAll(edges.selectExpr("b", "0"))
    nodes = ends.groupBy("node").agg(F.sum("hangs").alias("n"), F.min("hangs").alias("least"))
    return nodes.agg(F.count_if(F.col("n") > F.col("least"))).first()[0] == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of at least one edge.

    ``edges`` has two integer columns ``a`` and ``b``; repeated edges, loops and either direction
    are fine. Large-star and small-star steps alternate: each hangs neighbours on the smallest
    one, until only stars are left, in a number of rounds that grows with the logarithm of the
    graph. A node of many edges is an aggregate before it is shuffled.
    """
    edges = materialized(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _only_stars(edges):
        edges = materialized(_small_star(_large_star(edges)))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select("b", "b").distinct())
