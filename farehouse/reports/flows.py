"""Trip flow reports: origin-destination volumes by borough and zone, and peak concurrent trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.clock import hour_start
from farehouse.functions.columns import aliased_exprs
from farehouse.operators.intervals import daily_peak_overlap
from farehouse.operators.lookups import broadcast_if_small
from farehouse.operators.modeling import ROUTE_COLUMNS
from farehouse.operators.ranking import top_n_per_group
from farehouse.reports.star import LOCATION_ROLES, Star


def borough_flow_matrix(star: Star) -> DataFrame:
    """Aggregate trips by pickup and dropoff borough, with each pair's share of the pickup borough's trips."""
    measures = ["total_revenue", "avg_duration_minutes", "fare_per_mile"]
    pairs_df = star.report(
        ["trip_count", *measures], ["pickup_borough", "dropoff_borough"]
    )
    origin_share = F.col("trip_count") / F.sum("trip_count").over(
        Window.partitionBy("pickup_borough")
    )
    return pairs_df.select(
        "pickup_borough",
        "dropoff_borough",
        "trip_count",
        origin_share.alias("origin_share"),
        *measures,
    )


def top_routes_by_month(star: Star, routes: int = 10) -> DataFrame:
    """Return each month's top zone-to-zone routes by trip count. Zone names are joined after the top-N filter."""
    volume_df = star.report(
        ["trip_count", "total_revenue"], ["year_month", *ROUTE_COLUMNS]
    )
    top_df = top_n_per_group(
        volume_df,
        ["year_month"],
        [F.desc("trip_count"), *ROUTE_COLUMNS],
        routes,
        "route_rank",
    )
    zones_df = broadcast_if_small(star.locations())
    for role in LOCATION_ROLES:
        zone_names_df = zones_df.selectExpr(
            f"location_id AS {role}_location_id", f"zone_name AS {role}_zone"
        )
        top_df = top_df.join(zone_names_df, f"{role}_location_id", "left")
    return top_df.select(
        "year_month",
        "route_rank",
        *ROUTE_COLUMNS,
        "pickup_zone",
        "dropoff_zone",
        "trip_count",
        "total_revenue",
    )


def zone_hourly_net_flow(star: Star) -> DataFrame:
    """Count departures and arrivals per zone and hour, with a daily running total of net arrivals per zone."""
    events_df = star.fact.selectExpr(
        "stack(2, pickup_location_id, pickup_datetime, 1, 0, dropoff_location_id, dropoff_datetime, 0, 1)"
        " AS (location_id, moment, departs, arrives)"
    )
    hourly_df = events_df.groupBy(
        "location_id", *aliased_exprs(day="CAST(moment AS DATE)", hour="hour(moment)")
    ).agg(
        *aliased_exprs(
            departures="sum(departs)",
            arrivals="sum(arrives)",
            net_arrivals="sum(arrives) - sum(departs)",
        )
    )
    running_day_window = Window.partitionBy("location_id", "day").orderBy("hour")
    return hourly_df.select(
        "location_id",
        hour_start("day", "hour").alias("hour_start"),
        "departures",
        "arrivals",
        "net_arrivals",
        F.sum("net_arrivals").over(running_day_window).alias("day_balance"),
    )


def peak_concurrent_trips(star: Star) -> DataFrame:
    """Return the peak number of concurrent trips per day, a lower bound on the required fleet size."""
    peaks_df = daily_peak_overlap(star.fact, "pickup_datetime", "dropoff_datetime")
    return peaks_df.selectExpr(
        "day AS pickup_date", "started AS trip_count", "peak AS peak_trips", "peak_at"
    )
