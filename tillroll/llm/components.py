"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize


def _smallest(edges: DataFrame) -> DataFrame:
    """Every edge (u, v) with ``m``, the smallest of u and all its neighbours. The minimum
    is a grouped aggregate, so a node with very many neighbours reaches its reducer as one
    row for each task; the join back is one that Spark splits when it is skewed."""
    low = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(low, "u").withColumn("m", F.least("m", "u"))


def star_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (u, v, in either direction, of any type that has
    an order): root is the smallest node of its component.

    Alternates large-star and small-star steps: each hangs nodes onto the smallest known
    neighbour, so components of any shape become stars after a number of steps that grows
    with the logarithm of their size. Every step is written to the shared folder. An empty
    input gives an empty result.
    """
    edges = materialize(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = large.where("u > v").distinct()
        small = _smallest(down)
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", F.col("m").alias("v")))
        edges = materialize(small.where("u > v").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(edges.select("v", "v").distinct())
        before = state
