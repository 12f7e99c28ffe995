"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windcast.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node among it and its neighbours."""
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    return both.join(least, "node").where("other > node").select(F.col("other").alias("high"), "low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least).distinct()


def connect(edges: DataFrame) -> DataFrame:
    """``(high, low)`` edges between nodes as one edge from each node to the least of its component.

    Alternating star operations; each step works on edges alone, and the number of steps grows with
    the logarithm of the longest path. Nodes without an edge, and the least nodes, have no row.
    """
    edges = materialize(edges.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).where("high > low").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before, edges = state, materialize(_small_star(_large_star(edges)))
