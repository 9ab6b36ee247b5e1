"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from cohortsmith.functions.sql import aggregate
from cohortsmith.llm.documents import settle
from cohortsmith.operators.grouping import join_skewed, checkpoint_and_measure


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has the same two columns, with ``root < node``. Neighbours are only aggregated to
    their minimum and never collected, so there is no limit on a node's degree.
    """
    edges = settle(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        edges = settle(_small_star(_large_star(edges)))
    return edges


def find(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the roots of ``nodes`` in a task-local union-find forest, compressing paths in place."""
    while ((grandparents := parent[parent[nodes]]) != parent[nodes]).any():
        parent[nodes] = grandparents
    return grandparents


def union_pairs(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the trees of each pair ``a[i]``, ``b[i]`` in place, under the smaller root."""
    while len(a):
        a, b = find(parent, a), find(parent, b)
        a, b = np.maximum(a, b)[a != b], np.minimum(a, b)[a != b]
        np.minimum.at(parent, a, b)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    degrees = aggregate(
        _symmetrize_edges(edges), ["centre"], degree="count(*)", least="min(other)"
    )
    return degrees.filter("least < centre AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = aggregate(edges, ["node"], least="min(root)").toDF("root", "least")
    joined = join_skewed(
        edges, checkpoint_and_measure(min_neighbours), ["root"], "left"
    )
    return joined.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(aggregate(edges, ["node"], least="min(root)"), "node")
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()
