"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.session import cut_lineage


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to its smallest neighbour (or itself, if smaller)."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = edges.join(smallest, "a")
    linked = moved.where("b > a" if larger_only else "b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return linked if larger_only else linked.unionByName(smallest.withColumnRenamed("m", "b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has an edge, as ``node`` and ``component``.

    ``edges`` has two comparable columns, ``a`` and ``b``.  Each round links
    neighbours to their smallest neighbour, first the larger ones, then the
    smaller ones, until only stars are left; the number of rounds grows with the
    logarithm of the graph.  No node's edges are gathered in one row.
    """
    edges = edges.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()
    before = None
    while True:
        both = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
        large = _towards_smallest(both, larger_only=True).where("a <> b").distinct()
        edges = cut_lineage(_towards_smallest(large, larger_only=False).where("a <> b").distinct())
        state = edges.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node")))
