"""Least-squares fare models, each solved in closed form from moments computed in a single aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.clock import year_month
from farehouse.functions.columns import aliased_exprs
from farehouse.functions.numbers import all_finite
from farehouse.operators.modeling import build_fact_from_raw

METERED_RATE_CODE = 1
TYPICAL_TRIP_FILTER = (
    "trip_distance <= 50 AND trip_duration_minutes <= 180 AND fare_amount <= 200"
)

# Above this threshold, distance and duration are too collinear to separate the per-mile and per-minute rates.
MAX_SQUARED_CORRELATION = 0.9999


def fare_distance_trend(fact: DataFrame) -> DataFrame:
    """Fit a linear regression of fare on distance over all trips. The estimates are null unless distance varies."""
    distance_varies = "min(trip_distance) < max(trip_distance)"
    r_squared = "if(min(fare_amount) < max(fare_amount), regr_r2(fare_amount, trip_distance), 1)"
    return fact.where(all_finite("trip_distance", "fare_amount")).agg(
        *aliased_exprs(
            trip_count="count(*)",
            slope=f"if({distance_varies}, regr_slope(fare_amount, trip_distance), NULL)",
            intercept=f"if({distance_varies}, regr_intercept(fare_amount, trip_distance), NULL)",
            r_squared=f"if({distance_varies}, {r_squared}, NULL)",
        )
    )


def estimate_monthly_tariffs(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Estimate each month's base fare, per-mile rate and per-minute rate from typical metered trips.

    Takes raw rows because a malformed rate code such as 1.5 is indistinguishable from 1 in the fact table.
    The estimates are null when distance and duration are collinear or either is constant.
    """
    metered = build_fact_from_raw(
        trips.where(F.col("ratecodeid") == METERED_RATE_CODE), zones
    ).where(TYPICAL_TRIP_FILTER)
    variables = {"d": "trip_distance", "t": "trip_duration_minutes", "f": "fare_amount"}
    moments = (
        metered.select(
            year_month("pickup_date").alias("year_month"), *aliased_exprs(**variables)
        )
        .groupBy("year_month")
        .agg(
            *aliased_exprs(
                trip_count="count(*)",
                both_vary="min(d) < max(d) AND min(t) < max(t)",
                **{f"mean_{a}": f"avg({a})" for a in variables},
                **{
                    a + b: f"covar_pop({a}, {b})"
                    for a, b in ("dd", "tt", "ff", "dt", "df", "tf")
                },
            )
        )
    )
    is_solvable = f"both_vary AND dt * dt <= {MAX_SQUARED_CORRELATION} * dd * tt"
    return (
        moments.selectExpr(
            "*", f"if({is_solvable}, dd * tt - dt * dt, NULL) AS determinant"
        )
        .selectExpr(
            "*",
            "try_divide(df * tt - tf * dt, determinant) AS per_mile",
            "try_divide(tf * dd - df * dt, determinant) AS per_minute",
        )
        .selectExpr(
            "year_month",
            "trip_count",
            "mean_f - per_mile * mean_d - per_minute * mean_t AS base_fare",
            "per_mile",
            "per_minute",
            "sqrt(abs(ff - per_mile * df - per_minute * tf)) AS rmse",
        )
    )
