"""Hourly pickup forecasts per borough, based on the weekly seasonality of earlier months.

The fact table is aggregated once to hourly counts, so downstream data size is bounded by boroughs times hours.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.clock import explode_days_of_month, explode_hours, hour_start
from farehouse.functions.columns import aliased_exprs
from farehouse.months import Month
from farehouse.operators.modeling import with_holiday_name
from farehouse.reports.star import Star
from farehouse.sources.scratch import materialize

# Pseudocounts for additive smoothing, which shrinks observed counts toward those expected from a coarser aggregate.
PRIOR_TRIPS = 100
HOLIDAY_PRIOR_TRIPS = 5


def forecast_demand(
    history: Star,
    history_months: Collection[Month],
    actuals: Star,
    forecast_months: Collection[Month],
    holidays: DataFrame,
) -> DataFrame:
    """Return `forecast_trips` and `actual_trips` for every borough and hour in `forecast_months`.

    The forecast is the borough's baseline rate for that weekday and hour, multiplied by a holiday factor
    on holidays. Both are estimated from `history` only.
    """
    past_pickups = materialize(
        _hourly_pickups(history, history_months, holidays), "pickups"
    )
    rates = _baseline_rates(past_pickups.where("NOT is_holiday"))
    join_keys = ["place", "weekday", "hour"]
    factors = _holiday_factors(past_pickups.where("is_holiday").join(rates, join_keys))
    return (
        _hourly_pickups(actuals, forecast_months, holidays)
        .join(rates, join_keys, "left")
        .join(factors, ["is_holiday", "hour"], "left")
        .select(
            "place.borough",
            hour_start("date_day", "hour").alias("hour_start"),
            *aliased_exprs(
                actual_trips="trips",
                forecast_trips="coalesce(rate, 0) * coalesce(factor, 1)",
            ),
        )
    )


def _hourly_pickups(
    star: Star, months: Collection[Month], holidays: DataFrame
) -> DataFrame:
    """Count trips for every borough and hour in `months`. The `place` struct makes joins on borough null-safe."""
    borough_key = F.struct("borough").alias("place")
    counts = star.report(["trip_count"], ["borough", "pickup_date", "pickup_hour"])
    counts = counts.select(
        borough_key,
        *aliased_exprs(date_day="pickup_date", hour="pickup_hour"),
        "trip_count",
    )
    exploded_months = F.explode(
        F.lit([list(month) for month in months]).cast("array<array<int>>")
    )
    date_spine = (
        star.locations()
        .select(borough_key)
        .distinct()
        .withColumn("period", exploded_months)
        .selectExpr("place", "period[0] AS year", "period[1] AS month")
        .select("place", explode_days_of_month().alias("date_day"))
    )
    hour_spine = with_holiday_name(date_spine, holidays).withColumn(
        "hour", explode_hours()
    )
    return hour_spine.join(counts, ["place", "date_day", "hour"], "left").selectExpr(
        "place",
        "date_day",
        "hour",
        "weekday(date_day) AS weekday",
        "holiday_name IS NOT NULL AS is_holiday",
        "coalesce(trip_count, 0) AS trips",
    )


def _baseline_rates(non_holiday_pickups: DataFrame) -> DataFrame:
    """Estimate the hourly trip rate for each borough, weekday and hour.

    High-volume boroughs stay close to their own mean. Low-volume boroughs have noisy means, so they are
    shrunk toward the citywide seasonal pattern, scaled by their share of trips at that time of day.
    """
    slots = non_holiday_pickups.groupBy("place", "weekday", "hour").agg(
        *aliased_exprs(trips="sum(trips)", days="count(*)")
    )
    slots = slots.withColumn("weekend", F.col("weekday") >= 5)

    def sum_trips_by(*columns: str) -> Column:
        return F.sum("trips").over(Window.partitionBy(*columns))

    overall_share = F.try_divide(sum_trips_by("place"), sum_trips_by())
    share = overall_share * _smoothed_ratio(
        sum_trips_by("place", "weekend", "hour"),
        overall_share * sum_trips_by("weekend", "hour"),
        PRIOR_TRIPS,
    )
    slots = slots.withColumn("expected", share * sum_trips_by("weekday", "hour"))
    rate = F.expr("expected / days") * _smoothed_ratio(
        F.col("trips"), F.col("expected"), PRIOR_TRIPS
    )
    return slots.select("place", "weekday", "hour", rate.alias("rate"))


def _holiday_factors(holiday_pickups_with_rates: DataFrame) -> DataFrame:
    """Compute the median ratio of citywide holiday demand to baseline demand for each hour."""
    ratio = _smoothed_ratio(F.sum("trips"), F.sum("rate"), HOLIDAY_PRIOR_TRIPS)
    by_holiday = holiday_pickups_with_rates.groupBy(
        "is_holiday", "hour", "date_day"
    ).agg(ratio.alias("ratio"))
    return by_holiday.groupBy("is_holiday", "hour").agg(
        *aliased_exprs(factor="median(ratio)")
    )


def _smoothed_ratio(observed: Column, expected: Column, prior_trips: int) -> Column:
    return (observed + prior_trips) / (expected + prior_trips)
