"""Connected components of a large undirected graph, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlytics.llm.frames import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select("v", "u")).toDF("u", "v")
    # Stored, so that the join is free to split the links of a node with very many.
    smallest = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _below_to_smallest(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    smallest = stored(edges.groupBy("u").agg(F.min("v").alias("m")))
    linked = edges.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.union(smallest.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with a link; the root is its component's smallest node.

    ``edges`` holds two bigint columns of linked nodes, in any order and with
    repeats.  Two alternating steps turn each component into a star around its
    smallest node in a number of turns that grows with the logarithm of its
    diameter.  Each turn is stored in the shared folder, so a lost executor
    repeats one turn at most.  No links give no rows.
    """
    u, v = edges.columns
    current = stored(
        edges.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).where("u != v").distinct()
    )
    state = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    before = state(current)
    while before[0]:
        current = stored(_below_to_smallest(stored(_to_smallest(current))).where("u != v").distinct())
        now = state(current)
        if now == before:
            break
        before = now
    return current.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        current.select("v", "v").distinct()
    )
