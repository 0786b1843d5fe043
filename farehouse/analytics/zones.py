"""Graph analytics with zones as nodes and routes as edges weighted by trip count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.columns import aliased_exprs
from farehouse.operators.graph import link_components, page_rank
from farehouse.operators.modeling import ROUTE_COLUMNS
from farehouse.reports.star import Star
from farehouse.sources.scratch import materialize


def _flow_graph(star: Star) -> tuple[DataFrame, DataFrame]:
    """Return all zones and one edge per route. Edges are materialized so iterations do not rescan the fact table."""
    edges = star.report(["trip_count"], ROUTE_COLUMNS).toDF(
        "source", "target", "weight"
    )
    return star.locations().selectExpr("location_id AS node"), materialize(
        edges, "routes"
    )


def _with_traffic(zones: DataFrame, edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, leaving, entering)"
    )
    traffic = endpoints.groupBy("node").agg(
        *aliased_exprs(departures="sum(leaving)", arrivals="sum(entering)")
    )
    return zones.join(traffic, "node", "left").fillna(0, ["departures", "arrivals"])


def flow_rank(star: Star, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """Compute each zone's PageRank, with edges weighted by trip count. The ranks sum to 1."""
    zones, edges = _flow_graph(star)
    ranked = _with_traffic(page_rank(zones, edges, iterations, damping), edges)
    return ranked.selectExpr(
        "node AS location_id", "departures", "arrivals", "rank AS flow_rank"
    )


def catchment_groups(star: Star) -> DataFrame:
    """Link each zone to its most frequent destination, excluding self-loops, and group by connected component."""
    zones, edges = _flow_graph(star)
    top_target = F.min(F.struct(-F.col("weight"), "target"))["target"]
    destinations = (
        edges.where("source <> target")
        .groupBy(*aliased_exprs(node="source"))
        .agg(top_target.alias("target"))
    )
    links = materialize(
        _with_traffic(zones, edges).join(destinations, "node", "left"), "links"
    )
    members = links.join(link_components(links), "node")
    groups = members.groupBy("component").agg(
        *aliased_exprs(
            group_id="min(node)", group_zones="count(*)", group_trips="sum(departures)"
        )
    )
    return members.join(groups, "component").selectExpr(
        "node AS location_id",
        "target AS main_destination_id",
        "group_id",
        "group_zones",
        "group_trips",
    )
