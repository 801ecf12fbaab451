"""Connected components: in-memory for small graphs within a task, distributed for any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from adstrata.llm.frames import materialize


def local_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return roots


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Reduce ``(node, parent)`` edges to one edge from each node to its component's root.

    The root is the component's smallest node and has no row of its own. In each iteration, every
    node links its smaller neighbours to the smallest of them and pointer-jumps to its grandparent,
    so a chain of n nodes converges in O(log n) iterations. Adjacency lists are never collected. Both
    sides of the joins are materialized, so adaptive query execution can split partitions skewed by
    high-degree nodes, and a lost executor costs at most one iteration.
    """
    edges = materialize(_canonicalize_edges(input_edges.withColumn("moved", lit(True))))
    while not edges.filter("moved").isEmpty():
        min_parents = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("smallest"))
        )
        grandparents = min_parents.toDF("parent", "above")
        joined_edges = edges.join(min_parents, "node").join(
            grandparents, "parent", "left"
        )
        is_tree_edge = col("parent") == col("smallest")
        updated_edges = joined_edges.select(
            when(is_tree_edge, col("node")).otherwise(col("smallest")).alias("node"),
            coalesce("above", "parent").alias("parent"),
            (~is_tree_edge | col("above").isNotNull()).alias("moved"),
        )
        edges = materialize(_canonicalize_edges(updated_edges))
    return edges.drop("moved")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping duplicates and self-loops."""
    endpoints = greatest("node", "parent").alias("node"), least("node", "parent").alias(
        "parent"
    )
    return (
        edges.filter("node != parent")
        .groupBy(*endpoints)
        .agg(F.max("moved").alias("moved"))
    )
