"""Queries for the trips dashboard visuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.columns import aliased_exprs
from farehouse.reports.star import (
    Between,
    LocationRole,
    Selections,
    Star,
    build_selection_filter,
)
from farehouse.sources.tables import Table

# Months covered by the dashboard: the revenue chart range and the slicer options.
CHART_MONTHS = Between(202601, 202605)
SLICER_MONTHS = (
    "January 2026",
    "February 2026",
    "March 2026",
    "April 2026",
    "May 2026",
)

# Maps each selectable visual to the attribute it displays.
VISUALS = {"month": "year_month_label", "borough": "borough", "hour": "pickup_hour"}

SUMMARY_ATTRIBUTES = ("year_month", "borough", "pickup_hour", "payment_type_id")

# Additive measures, and the expressions that roll them up into the displayed measures.
_ADDITIVE_MEASURES = ("trip_count", "total_revenue", "total_fare")
_ROLLUP_EXPRS = {
    "trip_count": "coalesce(sum(trip_count), 0)",
    "total_revenue": "coalesce(sum(total_revenue), 0)",
    "avg_fare_per_trip": "try_divide(sum(total_fare), sum(trip_count))",
}


def kpi_cards(
    star: Star, by: tuple[str, ...] = (), where: Selections | None = None
) -> DataFrame:
    """Return revenue, distinct trip count and average fare. Unlike in charts, missing revenue stays null."""
    cards_df = star.report(
        ["billed_amount", "total_trips", "avg_fare_per_trip"], by, where
    )
    return cards_df.withColumnRenamed("billed_amount", "total_revenue")


def calendar_months(star: Star, where: Selections) -> DataFrame:
    """Return the selected months from the date dimension, including months without trips."""
    return (
        star.dates()
        .where(build_selection_filter(where))
        .where("day = 1")
        .select("year_month", "year_month_label")
    )


def revenue_by_month(star: Star, months: Between = CHART_MONTHS) -> DataFrame:
    """Return revenue for every calendar month in the range, with 0 for months without trips."""
    where = {"year_month": months}
    revenue_df = star.report(["total_revenue"], ["year_month"], where)
    chart_df = calendar_months(star, where).join(revenue_df, "year_month", "left")
    return chart_df.withColumn("total_revenue", F.zeroifnull("total_revenue")).orderBy(
        "year_month"
    )


def month_slicer_cards(
    star: Star, labels: tuple[str, ...] = SLICER_MONTHS
) -> DataFrame:
    """Return the KPI card values for each slicer month in chronological order."""
    where = {"year_month_label": labels}
    monthly_cards_df = calendar_months(star, where).join(
        kpi_cards(star, ("year_month",), where), "year_month", "left"
    )
    return monthly_cards_df.selectExpr(
        "year_month_label",
        "year_month",
        "total_revenue",
        "coalesce(total_trips, 0) AS total_trips",
        "avg_fare_per_trip",
    ).orderBy("year_month")


def trips_by_borough(star: Star, role: LocationRole = "pickup") -> DataFrame:
    """Return trip counts per borough in the fixed display order."""
    chart_df = star.report(["trip_count"], ["borough", "borough_sort_order"], role=role)
    return chart_df.orderBy("borough_sort_order", "borough")


def trips_by_zone(star: Star, role: LocationRole) -> DataFrame:
    """Return trip count, revenue and average fare per zone. Zones with the same name are reported separately."""
    zone_columns = [f"{role}_location_id", "borough", "zone_name", "service_zone"]
    return star.report(
        ["trip_count", "total_revenue", "avg_fare_per_trip"], zone_columns, role=role
    )


def trips_by_payment_type(star: Star) -> DataFrame:
    """Return trip count, revenue, tips and average fare per payment code, including codes not in the dimension."""
    return star.report(
        ["trip_count", "total_revenue", "total_tips", "avg_fare_per_trip"],
        ["payment_type_id", "payment_type_description"],
    )


def trips_by_pickup_hour(star: Star) -> DataFrame:
    """Return trip counts per pickup hour, ranked busiest first. The unpartitioned window has at most 24 rows."""
    rank_window = Window.orderBy(F.desc("trip_count"), "pickup_hour")
    return star.report(["trip_count"], ["pickup_hour"]).withColumn(
        "sort_position", F.row_number().over(rank_window)
    )


def duration_histogram(star: Star) -> DataFrame:
    """Return trip counts per five-minute duration bin."""
    return star.report(["trip_count"], ["duration_bin"]).withColumnRenamed(
        "duration_bin", "bin_start_minutes"
    )


def cross_filter(star: Star, selections: Selections) -> DataFrame:
    """Cross-filter the dashboard by `selections`, keyed by visual. Each visual applies every selection but its own.

    The fact table is scanned once and pre-aggregated by all visual attributes; each group is then rolled up into
    the visuals whose filters it matches. KPI cards apply every selection and return a row even if nothing matches.
    """
    if unknown := selections.keys() - VISUALS.keys():
        raise ValueError(
            f"Unknown visuals {sorted(unknown)}; choose from {sorted(VISUALS)}."
        )
    labels = {
        visual: F.col(attribute).cast("string") for visual, attribute in VISUALS.items()
    }
    visual_structs = [
        F.struct(
            F.lit(visual).alias("visual_name"),
            label.alias("member_label"),
            build_selection_filter(
                {
                    VISUALS[other]: selections[other]
                    for other in selections
                    if other != visual
                }
            ).alias("shown"),
        )
        for visual, label in {**labels, "cards": F.lit("all")}.items()
    ]
    aggregated_df = star.report(_ADDITIVE_MEASURES, list(VISUALS.values()))
    visible_df = aggregated_df.select(
        F.inline(F.array(*visual_structs)), *_ADDITIVE_MEASURES
    ).where("shown")
    default_cards_df = aggregated_df.sparkSession.sql(
        "SELECT 'cards' AS visual_name, 'all' AS member_label"
    )
    dashboard_df = visible_df.unionByName(default_cards_df, allowMissingColumns=True)
    return dashboard_df.groupBy("visual_name", "member_label").agg(
        *aliased_exprs(**_ROLLUP_EXPRS)
    )


def summary_cube(star: Star) -> DataFrame:
    """Precompute measures for every subset of `SUMMARY_ATTRIBUTES` so dashboard filters avoid a fact table scan.

    `rollup_mask` sets a bit for each rolled-up attribute (the first is most significant), distinguishing subtotals
    from actual nulls. Trips are pre-aggregated before the cube to avoid expanding each into sixteen rows.
    """
    cube = star.report(_ADDITIVE_MEASURES, SUMMARY_ATTRIBUTES).cube(*SUMMARY_ATTRIBUTES)
    summary_df = cube.agg(
        *aliased_exprs(rollup_mask="CAST(grouping_id() AS INT)", **_ROLLUP_EXPRS)
    )
    return summary_df.select("rollup_mask", *SUMMARY_ATTRIBUTES, *_ROLLUP_EXPRS)


def publish_summary(star: Star, table: Table) -> int:
    """Overwrite the summary table with `summary_cube` and return the number of rows written."""
    return table.overwrite(summary_cube(star))
