"""Demand and revenue trends over a gap-filled calendar.

Each report first aggregates the fact table to a few rows per day or month. Window functions run over those
aggregates, so their input size is bounded by the date dimension regardless of trip volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.clock import explode_hours, year_month
from farehouse.functions.columns import aliased_exprs
from farehouse.operators.modeling import CALENDAR_END, CALENDAR_START
from farehouse.reports.star import Star

_VOLUME_MEASURES = ("trip_count", "total_revenue")

_DAY_TYPE_EXPR = "CASE WHEN is_holiday THEN 'holiday' WHEN is_weekend THEN 'weekend' ELSE 'weekday' END AS day_type"


def _fill_missing_periods(
    volume_df: DataFrame, spine_df: DataFrame, period_col: str
) -> DataFrame:
    """Zero-fill the rows of `spine_df` missing from `volume_df`, from the first to the last period with trips."""
    grouped = spine_df.unionByName(volume_df, allowMissingColumns=True).groupBy(
        *spine_df.columns
    )
    filled_df = grouped.agg(
        *aliased_exprs(
            **{name: f"coalesce(sum({name}), 0)" for name in _VOLUME_MEASURES}
        )
    )
    active_period = f"CASE WHEN trip_count > 0 THEN {period_col} END"
    in_active_range = F.expr(
        f"{period_col} BETWEEN min({active_period}) OVER () AND max({active_period}) OVER ()"
    )
    return (
        filled_df.withColumn("in_span", in_active_range)
        .where("in_span")
        .drop("in_span")
    )


def daily_revenue_trend(star: Star) -> DataFrame:
    """Return daily revenue with its seven-day moving average, month-to-date total and seven-day lag."""
    daily_df = _fill_missing_periods(
        star.report(_VOLUME_MEASURES, ["date_day"]),
        star.dates().select("date_day"),
        "date_day",
    )
    date_window = Window.orderBy("date_day")
    month_to_date_window = Window.partitionBy(F.trunc("date_day", "month")).orderBy(
        "date_day"
    )
    return daily_df.withColumns(
        {
            "revenue_7d_avg": F.avg("total_revenue").over(
                date_window.rowsBetween(-6, 0)
            ),
            "month_to_date_revenue": F.sum("total_revenue").over(month_to_date_window),
            "revenue_week_before": F.lag("total_revenue", 7).over(date_window),
        }
    )


def borough_month_growth(star: Star) -> DataFrame:
    """Return monthly revenue per pickup borough, with its share of the monthly total and month-over-month growth."""
    month_starts = F.sequence(
        F.lit(CALENDAR_START), F.lit(CALENDAR_END), F.expr("INTERVAL 1 MONTH")
    )
    boroughs_df = star.locations().select("borough").distinct()
    spine_df = boroughs_df.withColumn("first_day", F.explode(month_starts))
    spine_df = spine_df.select("borough", year_month("first_day").alias("year_month"))
    monthly_df = _fill_missing_periods(
        star.report(_VOLUME_MEASURES, ["borough", "year_month"]), spine_df, "year_month"
    )
    month_total_revenue = F.sum("total_revenue").over(Window.partitionBy("year_month"))
    previous_month_revenue = F.lag("total_revenue").over(
        Window.partitionBy("borough").orderBy("year_month")
    )
    return monthly_df.withColumns(
        {
            "revenue_share": F.try_divide("total_revenue", month_total_revenue),
            "growth_factor": F.try_divide("total_revenue", previous_month_revenue),
        }
    )


def day_type_hourly_demand(star: Star) -> DataFrame:
    """Return trips per day and average fare by pickup hour for holidays, weekends and weekdays.

    The day count covers every day of each month that has trips, including days with no trips.
    """
    spine = (
        star.dates()
        .selectExpr("year_month", _DAY_TYPE_EXPR)
        .groupBy("year_month", "day_type")
    )
    spine = spine.agg(*aliased_exprs(days="count(*)")).withColumn(
        "pickup_hour", explode_hours()
    )
    demand_df = star.report(
        ["trip_count", "total_fare"],
        ["year_month", "is_holiday", "is_weekend", "pickup_hour"],
    )
    return (
        spine.unionByName(
            demand_df.selectExpr("*", _DAY_TYPE_EXPR), allowMissingColumns=True
        )
        .withColumn(
            "month_trips", F.sum("trip_count").over(Window.partitionBy("year_month"))
        )
        .where("month_trips > 0")
        .groupBy("day_type", "pickup_hour")
        .agg(
            *aliased_exprs(
                day_count="sum(days)",
                trip_count="coalesce(sum(trip_count), 0)",
                trips_per_day="coalesce(sum(trip_count), 0) / sum(days)",
                avg_fare_per_trip="sum(total_fare) / sum(trip_count)",
            )
        )
    )
