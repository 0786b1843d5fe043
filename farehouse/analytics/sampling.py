"""Deterministic sampling by trip ID, independent of file layout and row order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.keys import sample_sort_key
from farehouse.operators.fan_in import coalesce_for_fan_in
from farehouse.operators.ranking import top_n_per_group
from farehouse.reports.star import Star

SAMPLE_SEED = 42
SCATTER_POINTS = 5000


def sample_trips(
    trips: DataFrame, size: int = SCATTER_POINTS, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return the `size` trips with the smallest sample sort keys. Each task keeps its top N, avoiding a full sort."""
    keyed_trips = coalesce_for_fan_in(
        trips.withColumn("draw", sample_sort_key("trip_id", seed))
    )
    return keyed_trips.orderBy("draw").limit(size).drop("draw")


def sample_by_borough(
    star: Star, per_stratum: int = 100, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample up to `per_stratum` distinct trips per month and pickup borough, so small boroughs are represented.

    `sample_weight` is the number of distinct trips that each sampled trip represents.
    """
    stratum = F.struct("year_month", "borough").alias("stratum")
    trips = star.trips(["year_month", "borough"])
    distinct_trips = trips.select(
        "trip_id", "year_month", "borough", "trip_distance", "fare_amount"
    ).distinct()
    keyed_trips = distinct_trips.withColumn("draw", sample_sort_key("trip_id", seed))
    sample = top_n_per_group(
        keyed_trips,
        ["year_month", "borough"],
        ["draw", "trip_id"],
        per_stratum,
        "position",
    )
    weight = F.col("count") / F.least("count", F.lit(per_stratum))
    return (
        sample.select("*", stratum)
        .join(
            distinct_trips.groupBy("year_month", "borough")
            .count()
            .select(stratum, "count"),
            "stratum",
        )
        .select(*distinct_trips.columns, weight.alias("sample_weight"))
    )
