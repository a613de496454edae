"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (u long, v long); a component is
    named by its smallest node.

    Large-star and small-star steps alternate until the edges no longer change.
    Each step connects nodes to the smallest neighbour known, which is found by a
    combined aggregate, so a node with very many edges is no single task.
    """
    edges = edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges = stored(edges, "edges")
    before = None
    while (now := _state(edges)) != before:
        before = now
        edges = stored(_small_star(_large_star(edges)), "edges")
    roots = edges.groupBy("u").agg(F.min("v").alias("component")).withColumnRenamed("u", "node")
    return roots.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("least"))
    ends = edges.join(smallest, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
    return ends.where("u != v").distinct()
