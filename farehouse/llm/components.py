"""Connected components, computed in memory within a task or distributed for graphs of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from farehouse.functions.columns import aliased_exprs
from farehouse.llm.skew import attach
from farehouse.sources.scratch import Materializer


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest with an edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    is_leaf = parent != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parent[is_leaf]]


def connected_components(edges: DataFrame, store: Materializer) -> DataFrame:
    """Map each `node` to its `component`, the smallest node it can reach. The smallest node itself is omitted.

    `edges` must have two non-null columns. The algorithm alternates large-star and small-star steps (Kiveris et
    al., 2014), never increases the edge count, and needs O(log^2 n) steps at worst. A node's neighbors are only
    aggregated, never collected, and the joins split high-degree nodes to handle skew.
    """
    edges = (
        edges.toDF("a", "b")
        .where("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    while True:
        edges = store(edges.distinct())
        endpoints = edges.selectExpr("explode(array(high, low)) AS node", "low")
        neighbor_stats = store(
            endpoints.groupBy("node").agg(
                *aliased_exprs(least="min(low)", degree="count(*)")
            )
        )
        if neighbor_stats.where("least < node AND degree > 1").isEmpty():
            return edges.toDF("node", "component")
        large_star = attach(
            edges,
            neighbor_stats.withColumnRenamed("node", "low"),
            ["low"],
            weight="degree",
            spread=["high"],
        )
        edges = store(large_star.selectExpr("high", "least AS low"))
        lower_neighbor_stats = store(
            edges.groupBy("high").agg(
                *aliased_exprs(least="min(low)", degree="count(*)")
            )
        )
        small_star = attach(
            edges, lower_neighbor_stats, ["high"], weight="degree", spread=["low"]
        )
        edges = small_star.selectExpr(
            "if(low = least, high, low) AS high", "least AS low"
        )
