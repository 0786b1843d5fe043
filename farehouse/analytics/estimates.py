"""Bounded-memory estimates of distinct counts, quantiles and frequent routes."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.columns import aliased_exprs
from farehouse.functions.keys import fingerprint
from farehouse.months import MONTH_COLUMNS, Month
from farehouse.operators.fan_in import coalesce_for_fan_in
from farehouse.operators.modeling import FACT_NATURAL_KEY, ROUTE_COLUMNS
from farehouse.plans.lakehouse import Lakehouse
from farehouse.reports.star import Star

# 2^16 registers: at most 64 KiB per sketch, for a standard error of 0.4%.
SKETCH_BITS = 16

# Quantiles have a relative rank error of at most 1 / 5000.
QUANTILE_ACCURACY = 5000
QUANTILE_MEASURES = ("fare_amount", "trip_distance", "trip_duration_minutes")


def monthly_sketches(fact: DataFrame) -> DataFrame:
    """Compute the trip count and HyperLogLog sketches of trip natural keys and routes for each month."""
    hashed = coalesce_for_fan_in(
        fact.withColumns(
            {"trip": fingerprint(FACT_NATURAL_KEY), "route": fingerprint(ROUTE_COLUMNS)}
        )
    )
    return hashed.groupBy(*MONTH_COLUMNS).agg(
        *aliased_exprs(
            trip_count="count(*)",
            trips=f"hll_sketch_agg(trip, {SKETCH_BITS})",
            routes=f"hll_sketch_agg(route, {SKETCH_BITS})",
        )
    )


def refresh_sketches(lake: Lakehouse, months: Collection[Month] | None = None) -> None:
    """Rebuild the stored sketches from the fact table. If `months` is given, read and replace only those months."""
    sketches = monthly_sketches(lake.fact.read(months))
    if months is None:
        lake.trip_sketches.overwrite(sketches)
    else:
        lake.trip_sketches.replace_months(sketches, months)


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trips and routes per month and overall (labelled `all`), using only the sketches."""
    estimates = aliased_exprs(
        trip_count="coalesce(sum(trip_count), 0)",
        approx_trips="hll_sketch_estimate(hll_union_agg(trips))",
        approx_routes="hll_sketch_estimate(hll_union_agg(routes))",
    )
    by_month = sketches.groupBy(
        *aliased_exprs(period_label="format_string('%04d-%02d', year, month)")
    ).agg(*estimates)
    return by_month.union(sketches.agg(F.lit("all"), *estimates))


def borough_quantiles(
    star: Star, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate quantiles of fare, distance and duration per pickup borough in one pass.

    NaN sorts above every number. The sketch cannot order NaN, so it is replaced with infinity and restored
    for percentiles that rank above all non-NaN values.
    """
    fractions = ", ".join(f"{percentile:d} / 100" for percentile in percentiles)
    summaries = (
        f"""struct(
            '{measure}' AS measure_name,
            percentile_approx(nanvl({measure}, double('inf')), array({fractions}), {QUANTILE_ACCURACY}) AS found,
            count_if(NOT isnan({measure})) AS numbers,
            max(nanvl({measure}, NULL)) AS greatest)""" for measure in QUANTILE_MEASURES
    )
    by_borough = coalesce_for_fan_in(star.trips(["borough"])).groupBy("borough")
    return (
        by_borough.agg(
            *aliased_exprs(
                trip_count="count(*)", summaries=f"array({', '.join(summaries)})"
            )
        )
        .select("borough", "trip_count", F.inline("summaries"))
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("index", "percent_level")
        )
        .selectExpr(
            "borough",
            "measure_name",
            "percent_level",
            "trip_count",
            "if(percent_level * trip_count > 100 * numbers, double('NaN'), least(found[index], greatest))"
            " AS approx_value",
        )
    )


def frequent_routes(fact: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the routes that account for at least `min_share` of all trips.

    Route cardinality is bounded by the number of zone pairs, so per-route counts take no more space
    than a frequency sketch and are exact.
    """
    route_counts = fact.groupBy(*ROUTE_COLUMNS).agg(
        *aliased_exprs(approx_trip_count="count(*)")
    )
    total = route_counts.agg(F.sum("approx_trip_count")).scalar()
    return route_counts.withColumn("total_trips", total).where(
        F.col("approx_trip_count") / total >= min_share
    )
