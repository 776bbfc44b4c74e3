"""Connected components of a graph whose edges are a distributed table, or fit in one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklane.llm.tables import stored


def _star(edges: DataFrame) -> DataFrame:
    """Point every neighbour of a node, and the node, at the smallest of them.

    ``edges`` has columns u and v; only neighbours v of u are moved.
    """
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return edges.join(least, "u")


def connected(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, root) for every node with an edge; the root is the smallest node reachable.

    Alternates two rewrites until nothing changes: each larger neighbour of a
    node is linked to the smallest neighbour, then each smaller one is. Paths
    halve with every round, no edge is ever copied, and a node with many
    neighbours is a skewed join key, which adaptive execution splits.
    """
    edges = stored(spark, edges.toDF("u", "v").where("u <> v").distinct(), "links")
    shape = None
    while True:
        both = edges.union(edges.select("v", "u"))
        large = _star(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = large.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
        small = _star(down)
        edges = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", "m"))
        edges = stored(spark, edges.where("u <> v").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == shape:
            return edges.toDF("node", "root").union(edges.select("v", "v").distinct())
        shape = now


def merge_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of ``a`` and ``b``; ``root`` names the smallest member of each set."""
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
        np.minimum.at(root, a, b)
        while (up := root[root] != root).any():
            root[up] = root[root[up]]
    return root
