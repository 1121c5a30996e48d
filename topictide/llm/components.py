"""Connected components of a graph with integer node ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topictide.llm.rows import salted_join
from topictide.llm.scratch import ScratchTable

EDGE_SCHEMA = "node bigint, parent bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every non-root node to its component's root, the node with the smallest id.

    Each input edge must point from a ``node`` to a smaller ``parent``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which never increase the edge count and
    converge in a roughly logarithmic number of iterations. No step collects a high-degree node's edges in one task.
    """
    checkpoint = ScratchTable(edges.distinct())
    while not _is_star_forest(checkpoint.rows):
        with checkpoint as current_edges:
            checkpoint = ScratchTable(
                _small_star(_large_star(current_edges)).distinct()
            )
    return checkpoint.rows


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute connected components within a task, returning one edge from each non-root node to its root."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while ((roots := parents[endpoints])[0] != roots[1]).any():
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
    has_parent = parents != np.arange(len(nodes))
    return nodes[has_parent], nodes[parents[has_parent]]


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    joined = salted_join(
        edges,
        _get_min_parents(edges).withColumnRenamed("node", "parent"),
        "parent",
        ["node"],
    )
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that one."""
    node = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = salted_join(edges, _get_min_parents(edges), "node", ["parent"])
    return joined.select(node.alias("node"), F.col("least").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("links") > 1)).isEmpty()
