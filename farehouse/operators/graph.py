"""Graph algorithms implemented as iterative joins. Nodes are non-null ids in a `node` column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.columns import aliased_exprs
from farehouse.operators.lookups import broadcast_if_small
from farehouse.sources.scratch import materialize

ITERATIONS_PER_CHECKPOINT = 7


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute weighted PageRank (`node`, `rank`) over `edges` (`source`, `target`, `weight`) from uniform ranks.

    Rank from teleportation and dangling nodes goes to a virtual hub with a null id, whose transitions are
    the average of all nodes' transitions. Each iteration is then a single join and sum, with no separate
    total to collect, and the hub adds two edges per node instead of one per pair. `edges` is read
    several times, so it should be materialized.
    """
    uniform_share = F.lit(1 / max(nodes.count(), 1))
    out_weights = edges.groupBy("source").agg(*aliased_exprs(outflow="sum(weight)"))
    link_edges = edges.join(out_weights, "source").select(
        "source", "target", damping * F.expr("weight / outflow")
    )
    teleport_edges = nodes.join(out_weights, F.expr("node = source"), "left").select(
        "node", F.lit(None), F.when(F.isnull("outflow"), 1.0).otherwise(1 - damping)
    )
    node_edges = link_edges.union(teleport_edges).toDF("source", "target", "share")
    hub_edges = node_edges.groupBy("target").agg(
        (F.sum("share") * uniform_share).alias("share")
    )
    transitions = broadcast_if_small(
        materialize(
            node_edges.unionByName(hub_edges, allowMissingColumns=True), "steps"
        )
    )

    ranks = nodes.sparkSession.sql("SELECT NULL AS node, 1D AS rank")
    for iteration in range(1, iterations + 1):
        ranks = _propagate_ranks(ranks, transitions)
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            ranks = materialize(ranks, "ranks")
    redistribution = nodes.select("node", "node", F.lit(1.0)).union(
        nodes.select(F.lit(None), "node", uniform_share)
    )
    return _propagate_ranks(ranks, redistribution.toDF("source", "target", "share"))


def _propagate_ranks(ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    contributions = ranks.join(transitions, F.expr("node <=> source"))
    return contributions.groupBy(*aliased_exprs(node="target")).agg(
        *aliased_exprs(rank="sum(rank * share)")
    )


def link_components(links: DataFrame) -> DataFrame:
    """Find the connected components (`node`, `component`) of a graph where each `node` has one nullable `target`.

    All paths in a component end in the same cycle, whose minimum node id is used as the label. Pointer
    jumping doubles the path length in each iteration, so a chain of n nodes takes O(log n) iterations.
    """
    # `lowest` is the minimum node id on the path from `node` (inclusive) to `ahead` (exclusive).
    paths = links.selectExpr(
        "node", "target", "coalesce(target, node) AS ahead", "node AS lowest"
    )
    while True:
        next_hops = broadcast_if_small(
            paths.selectExpr("node AS ahead", "ahead AS further", "lowest AS component")
        )
        extended_paths = (
            paths.drop("component")
            .join(next_hops, "ahead")
            .selectExpr(
                "node",
                "target",
                "further AS ahead",
                "least(lowest, component) AS lowest",
                "component",
            )
        )
        paths = materialize(extended_paths, "walks")
        targets = broadcast_if_small(
            paths.selectExpr("node AS target", "component AS target_component")
        )
        if (
            paths.join(targets, "target")
            .where("component <> target_component")
            .isEmpty()
        ):
            return paths.select("node", "component")
