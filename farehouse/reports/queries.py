"""Entry points for running reports against an extract."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farehouse.plans.lakehouse import Lakehouse
from farehouse.reports import dashboard, flows, trends
from farehouse.reports.star import Between, LocationRole, Selections, Star

EVENING_RUSH_SELECTIONS: Selections = {
    "month": ("February 2026", "March 2026"),
    "borough": ("Eastmarrow",),
    "hour": (17, 18),
}

WEEKENDS_OF_2026: Selections = {
    "year_month": Between(202601, 202612),
    "is_weekend": (True,),
}


def dashboard_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three KPI cards: revenue, distinct trips and average fare."""
    return dashboard.kpi_cards(Star.from_extract(spark, data_dir))


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue for the line chart, with 0 for months without trips."""
    return dashboard.revenue_by_month(Star.from_extract(spark, data_dir))


def month_slicer_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI cards for each option in the month slicer."""
    return dashboard.month_slicer_cards(Star.from_extract(spark, data_dir))


def trips_by_pickup_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts by pickup borough for the bar chart."""
    return dashboard.trips_by_borough(Star.from_extract(spark, data_dir))


def trips_by_dropoff_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and revenue by dropoff zone."""
    return dashboard.trips_by_zone(Star.from_extract(spark, data_dir), "dropoff")


def trips_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts, revenue and tips by payment type."""
    return dashboard.trips_by_payment_type(Star.from_extract(spark, data_dir))


def trips_by_pickup_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts by pickup hour for the column chart, busiest hour first."""
    return dashboard.trips_by_pickup_hour(Star.from_extract(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of trip durations in five-minute bins."""
    return dashboard.duration_histogram(Star.from_extract(spark, data_dir))


def dashboard_cross_filter(
    spark: SparkSession, data_dir: str, selections: Selections = EVENING_RUSH_SELECTIONS
) -> DataFrame:
    """Return the data for every dashboard visual, cross-filtered by `selections`."""
    return dashboard.cross_filter(Star.from_extract(spark, data_dir), selections)


def dashboard_adhoc_query(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = (
        "trip_count",
        "total_revenue",
        "total_tips",
        "avg_fare_per_trip",
    ),
    by: Sequence[str] = ("year_month", "borough", "payment_type_description"),
    where: Selections = WEEKENDS_OF_2026,
    role: LocationRole = "dropoff",
) -> DataFrame:
    """Run an ad hoc star schema query. Defaults to 2026 weekend trips by month, dropoff borough and payment type."""
    return Star.from_extract(spark, data_dir).report(measures, by, where, role)


def dashboard_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the summary of dashboard measures by month, borough, hour and payment type."""
    table = Lakehouse.in_scratch(spark).dashboard_summary
    dashboard.publish_summary(Star.from_extract(spark, data_dir), table)
    return table.read()


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with its seven-day moving average, month-to-date total and seven-day lag."""
    return trends.daily_revenue_trend(Star.from_extract(spark, data_dir))


def borough_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's monthly revenue, revenue share and month-over-month growth."""
    return trends.borough_month_growth(Star.from_extract(spark, data_dir))


def day_type_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly demand for holidays, weekends and weekdays."""
    return trends.day_type_hourly_demand(Star.from_extract(spark, data_dir))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin-destination matrix between boroughs."""
    return flows.borough_flow_matrix(Star.from_extract(spark, data_dir))


def top_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten routes by trip count."""
    return flows.top_routes_by_month(Star.from_extract(spark, data_dir))


def zone_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departures, arrivals and net arrivals per zone and hour."""
    return flows.zone_hourly_net_flow(Star.from_extract(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per day."""
    return flows.peak_concurrent_trips(Star.from_extract(spark, data_dir))
