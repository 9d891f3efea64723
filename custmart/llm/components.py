"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custmart.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (a, b: two longs); component is its smallest node.

    Each step links nodes to the smallest neighbour and never adds edges, so
    the graph shrinks to stars in a logarithmic number of steps. A node with
    very many neighbours only enters partial minima and joins that Spark can
    split. Steps are stored in the shared folder. An empty table gives an
    empty result; loops and repeated edges change nothing.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a != b").distinct(), "edges")
    while True:
        both = edges.union(edges.select("b", "a"))
        large = (_to_smallest(both).filter("b > a"))
        large = stored(large.select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "large-star")
        small = _to_smallest(large)
        small = stored(small.select("b", "m").union(small.select("a", "m")).filter("b != m")
                       .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "small-star")
        # Done once every node has one link and no link's target has a link itself.
        extra = small.groupBy("a").agg(F.count("*").alias("n")).filter("n > 1").select("a")
        chained = small.join(small.select(F.col("a").alias("b")), "b", "left_semi").select("a")
        if extra.union(chained).isEmpty():
            break
        edges = small
    roots = small.select(F.col("b").alias("node")).distinct()
    return small.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with m, the smallest node among ``a`` and its neighbours."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(smallest, "a")
