"""Distributed connected components for graphs that may not fit on one machine.

Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014) turn every component into a star rooted at its smallest node. The edge count never increases.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, greatest, least, some, when

from tablesync.llm.skew import with_group_min
from tablesync.session import ScratchTable, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``root``) for every node except each component's root, its smallest node.

    ``edges`` is a two-column, undirected edge list. Duplicate edges, self-loops and edges with a
    null endpoint are ignored. Each iteration is checkpointed to shared scratch space, replacing
    the previous one, so losing an executor only reruns tasks from the current iteration.
    """
    valid_edges = edges.toDF("one", "other").where("one != other")
    directed_edges = valid_edges.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("root")
    )
    with ScratchTable() as checkpoint:
        current = checkpoint.replace(directed_edges.distinct())
        while not _is_star_forest(current):
            current = checkpoint.replace(_small_star(_large_star(current)))
        return materialize(current)


def union_find_roots(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run union-find in one task; ``roots[i]`` is the smallest index connected to ``i`` so far."""
    while True:
        is_disjoint = roots[left] != roots[right]
        if not is_disjoint.any():
            return roots
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, root, root, node) AS (centre, other)"
    )
    neighbours = with_group_min(symmetric_edges, "centre", "other", spread_by="other")
    return neighbours.where("other > centre").select(
        col("other").alias("node"), least("centre", "minimum").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    neighbours = with_group_min(edges, "node", "root", spread_by="root")
    child = when(col("root") == col("minimum"), col("node")).otherwise(col("root"))
    return neighbours.select(
        child.alias("node"), col("minimum").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    aggregations = count("*").alias("links"), some("points").alias("points")
    degrees = endpoints.groupBy("node").agg(*aggregations)
    return degrees.where("points AND links > 1").count() == 0
