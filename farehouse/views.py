"""Predefined reports and audits over a lake's stored tables.

Each view has the same name as the query that computes it from an extract. Here, a report scans only the
fact columns it needs and does not have to deduplicate first.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from farehouse.analytics import anomalies, estimates, fares, sampling, segments, zones
from farehouse.audits import billing, deliveries, loads, rejections
from farehouse.months import Month
from farehouse.plans import quality
from farehouse.plans.lakehouse import Lakehouse
from farehouse.plans.silver import read_zone_lookup
from farehouse.reports import dashboard, flows, trends
from farehouse.reports.star import Star


@dataclass(frozen=True)
class Reading:
    """Access to a lake's trip data, optionally filtered to specific months."""

    lake: Lakehouse
    months: Collection[Month] | None = None

    @property
    def star(self) -> Star:
        return Star.from_lake(self.lake, self.months)

    @property
    def fact(self) -> DataFrame:
        return self.lake.fact.read(self.months)

    @property
    def bronze(self) -> DataFrame:
        return self.lake.bronze.read(self.months)

    @property
    def zones(self) -> DataFrame:
        return read_zone_lookup(self.lake)


VIEWS: dict[str, Callable[[Reading], DataFrame]] = {
    # Dashboard
    "dashboard_kpi_cards": lambda ctx: dashboard.kpi_cards(ctx.star),
    "revenue_by_month": lambda ctx: dashboard.revenue_by_month(ctx.star),
    "month_slicer_cards": lambda ctx: dashboard.month_slicer_cards(ctx.star),
    "trips_by_pickup_borough": lambda ctx: dashboard.trips_by_borough(ctx.star),
    "trips_by_dropoff_zone": lambda ctx: dashboard.trips_by_zone(ctx.star, "dropoff"),
    "trips_by_payment_type": lambda ctx: dashboard.trips_by_payment_type(ctx.star),
    "trips_by_pickup_hour": lambda ctx: dashboard.trips_by_pickup_hour(ctx.star),
    "duration_histogram": lambda ctx: dashboard.duration_histogram(ctx.star),
    "fare_distance_trend": lambda ctx: fares.fare_distance_trend(ctx.fact),
    # Trends and flows
    "daily_revenue_trend": lambda ctx: trends.daily_revenue_trend(ctx.star),
    "borough_month_growth": lambda ctx: trends.borough_month_growth(ctx.star),
    "day_type_hourly_demand": lambda ctx: trends.day_type_hourly_demand(ctx.star),
    "borough_flow_matrix": lambda ctx: flows.borough_flow_matrix(ctx.star),
    "top_routes_by_month": lambda ctx: flows.top_routes_by_month(ctx.star),
    "zone_hourly_net_flow": lambda ctx: flows.zone_hourly_net_flow(ctx.star),
    "peak_concurrent_trips": lambda ctx: flows.peak_concurrent_trips(ctx.star),
    # Analytics
    "trip_sample_by_borough": lambda ctx: sampling.sample_by_borough(ctx.star),
    "approx_distinct_trips": lambda ctx: estimates.distinct_estimates(
        ctx.lake.trip_sketches.read(ctx.months)
    ),
    "approx_trip_quantiles": lambda ctx: estimates.borough_quantiles(ctx.star),
    "approx_heavy_routes": lambda ctx: estimates.frequent_routes(ctx.fact),
    "fare_model_by_month": lambda ctx: fares.estimate_monthly_tariffs(
        ctx.bronze, ctx.zones
    ),
    "zone_flow_rank": lambda ctx: zones.flow_rank(ctx.star),
    "zone_catchment_groups": lambda ctx: zones.catchment_groups(ctx.star),
    "trip_anomaly_scores": lambda ctx: anomalies.score_trips(
        ctx.fact, anomalies.compute_signal_baselines(ctx.fact)
    ),
    # Most recently published segments. These views always cover all months.
    "cluster_report_page": lambda ctx: segments.build_segment_report(
        ctx.lake.trip_clusters.read()
    ),
    "cluster_scatter_points": lambda ctx: sampling.sample_trips(
        ctx.lake.trip_clusters.read()
    ),
    "cluster_profiles": lambda ctx: segments.segment_profiles(
        ctx.lake.trip_clusters.read(),
        segments.load_model(ctx.lake.segment_model).scaling,
    ),
    # Audits
    "month_reconciliation": lambda ctx: quality.reconcile(ctx.lake, ctx.months),
    "star_schema_tests": lambda ctx: quality.run_star_tests(ctx.lake, ctx.months),
    "star_schema_test_failures": lambda ctx: quality.get_star_test_failures(
        ctx.lake, ctx.months
    ),
    "raw_column_profile": lambda ctx: deliveries.column_profile(ctx.bronze),
    "orphan_code_report": lambda ctx: deliveries.orphan_codes(
        ctx.bronze, ctx.zones, ctx.lake.dim_payment_type.read()
    ),
    "repeated_trip_report": lambda ctx: deliveries.find_duplicate_trips(
        ctx.bronze, ctx.zones
    ),
    "quarantine_reason_report": lambda ctx: rejections.rule_failures(
        ctx.bronze, ctx.zones
    ),
    "boundary_trip_recovery": lambda ctx: rejections.find_out_of_month_trips(
        ctx.bronze, ctx.zones
    ),
    "refund_adjusted_revenue": lambda ctx: rejections.refund_adjusted_revenue(
        ctx.bronze, ctx.zones
    ),
    "fare_total_audit": lambda ctx: billing.billing_discrepancies(
        ctx.lake.silver.read(ctx.months)
    ),
    "fare_per_mile_outliers": lambda ctx: billing.fare_per_mile_outliers(ctx.fact),
    "daily_volume_check": lambda ctx: loads.daily_volume(
        ctx.fact, ctx.months or ctx.lake.bronze.months(), ctx.lake.holidays.read()
    ),
    "run_health_report": lambda ctx: loads.run_health(ctx.lake.run_log.read()),
}
