"""Local (single-task) and distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, when

from wordodds.storage import scratch


def local_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label nodes ``0 .. n_nodes - 1`` with the smallest node in their component, given edges ``left[i] - right[i]``."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and all its parents to the smallest of those parents."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    # Materialize so both sides of the join are shuffled, letting Spark split the skewed partition of a high-degree node.
    joined = edges.join(scratch.materialize(min_parents), "node")
    parent_changed = col("parent") != col("smallest")
    node = when(parent_changed, col("parent")).otherwise(col("node"))
    return joined.select(node.alias("node"), col("smallest").alias("parent")).distinct()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for edges ``(node, other)``. A component's smallest node is its id and gets no row.

    Alternates the small-star and large-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). They never add edges and converge quickly even on long chains. Minima are aggregated map-side, all joins
    allow AQE to split the skewed partition of a hot root, and every step is materialized to shared scratch storage.
    """
    directed_edges = input_edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("parent")
    )
    edges = scratch.materialize(directed_edges.filter(col("node") != col("parent")))
    while True:
        parents = edges.groupBy("node").agg(
            F.min("parent").alias("smallest"), F.max("parent").alias("largest")
        )
        parents, totals = scratch.materialize_with_totals(
            parents, forks=count_if(col("smallest") != col("largest"))
        )
        ancestors = parents.select(
            col("node").alias("parent"), col("smallest").alias("ancestor")
        )
        if (
            not totals["forks"]
            and edges.join(ancestors, "parent", "left_semi").isEmpty()
        ):
            return parents.select("node", col("smallest").alias("component"))
        compressed_edges = edges.join(ancestors, "parent", "left").selectExpr(
            "node", "nvl(ancestor, parent) AS parent"
        )
        edges = scratch.materialize(compressed_edges)
        if totals["forks"]:
            edges = scratch.materialize(_small_star(edges))
