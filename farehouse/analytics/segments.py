"""Trip segmentation using k-means clustering on distance, fare and duration."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.analytics.fares import fare_distance_trend
from farehouse.functions.columns import aliased_exprs
from farehouse.functions.numbers import all_finite
from farehouse.operators import kmeans
from farehouse.plans.lakehouse import Lakehouse
from farehouse.sources.literals import create_literal_df
from farehouse.sources.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    STRING,
    TRIP_CLUSTERS,
    columns,
)
from farehouse.sources.tables import Table

# Features and k-means hyperparameters for the segment model.
FEATURES = ("trip_distance", "fare_amount", "trip_duration_minutes")
SEGMENT_COUNT = 4
NUM_INITS = 10
SEED = 42

# Upper bounds of the distance bands, in miles. The last band is unbounded.
BAND_LIMITS = (2, 5, 10)

_PROFILE_AGGREGATES = {
    "trip_count": "count(*)",
    "avg_trip_distance": "avg(trip_distance)",
    "avg_fare": "avg(fare_amount)",
    "avg_trip_duration_minutes": "avg(trip_duration_minutes)",
}
_CENTER_COLUMNS = ("center_distance", "center_fare", "center_minutes")
_MODEL_SCHEMA = columns(
    cluster=INT,
    feature=STRING,
    mean=DOUBLE,
    deviation=DOUBLE,
    standardized_center=DOUBLE,
)
_SWEEP_SCHEMA = columns(cluster_count=INT, trip_count=BIGINT, within_cost=DOUBLE)


def trip_features(fact: DataFrame) -> DataFrame:
    """Select the trip ID and features, dropping trips with non-finite features because they cannot be clustered."""
    return fact.select("trip_id", *FEATURES).where(all_finite(*FEATURES))


def fit_segments(features: DataFrame, k: int = SEGMENT_COUNT) -> kmeans.Model:
    """Fit `k` segments on all trips. Segments are numbered from 0 by ascending distance, then fare."""
    return kmeans.fit(features, FEATURES, [k], NUM_INITS, SEED)[k].model


def publish_segments(lake: Lakehouse, refit: bool = True) -> int:
    """Overwrite the cluster table with labelled trips from the fact table and return the row count.

    If `refit` is False, the saved model is reused so that segment definitions stay stable across months.
    """
    features = trip_features(lake.fact.read())
    if refit:
        save_model(fit_segments(features), lake.segment_model)
    lake.trip_clusters.create()
    return lake.trip_clusters.overwrite(
        load_model(lake.segment_model).label(features).to(TRIP_CLUSTERS)
    )


def save_model(model: kmeans.Model, table: Table) -> None:
    """Save the scaling parameters and cluster centers, one row per cluster and feature."""
    scaling = model.scaling
    rows = (
        (cluster, *parameters)
        for cluster, center in enumerate(model.centers)
        for parameters in zip(
            scaling.features, scaling.means, scaling.deviations, center
        )
    )
    table.overwrite(create_literal_df(table.spark, rows, _MODEL_SCHEMA).coalesce(1))


def load_model(table: Table) -> kmeans.Model:
    """Load a model written by `save_model`."""
    rows = sorted(
        table.read().collect(),
        key=lambda row: (row.cluster, FEATURES.index(row.feature)),
    )
    moments = {row.feature: (row.mean, row.deviation) for row in rows}
    means, stddevs = np.array(
        [moments.get(feature, (0.0, 1.0)) for feature in FEATURES]
    ).T
    centers = np.array([row.standardized_center for row in rows]).reshape(
        -1, len(FEATURES)
    )
    return kmeans.Model(kmeans.Scaling(FEATURES, means, stddevs), centers)


def with_segment_centers(features: DataFrame, model: kmeans.Model) -> DataFrame:
    """Label each trip and add its segment's center in the original feature units."""
    coordinates = model.unscaled_centers.T.tolist()
    return model.label(features).withColumns(
        {
            name: F.get(F.lit(values), "cluster").cast("double")
            for name, values in zip(_CENTER_COLUMNS, coordinates)
        }
    )


def segment_profiles(labelled: DataFrame, scaling: kmeans.Scaling) -> DataFrame:
    """Compute each segment's size, feature means, and within-cluster sum of squares in standardized units."""
    variance = sum(
        F.var_pop(F.col(name) / stddev)
        for name, stddev in zip(FEATURES, scaling.deviations.tolist())
    )
    profiles = labelled.groupBy("cluster").agg(
        *aliased_exprs(**_PROFILE_AGGREGATES),
        (F.count("*") * variance).alias("within_cost"),
    )
    return profiles.withColumn(
        "total_trips", F.sum("trip_count").over(Window.partitionBy())
    )


def build_segment_report(labelled: DataFrame) -> DataFrame:
    """Build the segment report from the published trips, without reclustering or sampling.

    Returns one row per segment, distance and fare, with the trip count, the fare predicted by the overall
    trend line (null unless distance varies), and the segment's profile. The profiles have one row per
    segment, so they are broadcast and only the aggregated points are shuffled.
    """
    trend = fare_distance_trend(labelled).first()
    trend_fare = (
        F.col("trip_distance") * F.lit(trend.slope) + F.lit(trend.intercept)
    ).alias("trend_fare")
    profiles = (
        labelled.groupBy("cluster")
        .agg(*aliased_exprs(**_PROFILE_AGGREGATES))
        .withColumnRenamed("trip_count", "cluster_trips")
    )
    points = labelled.groupBy("cluster", "trip_distance", "fare_amount").agg(
        *aliased_exprs(point_trips="count(*)")
    )
    return points.select("*", trend_fare).join(F.broadcast(profiles), "cluster")


def segment_count_sweep(features: DataFrame, max_k: int = 8) -> DataFrame:
    """Compute the explained variance for each segment count from 1 to `max_k`."""
    fits = kmeans.fit(features, FEATURES, range(1, max_k + 1), NUM_INITS, SEED)
    costs = create_literal_df(
        features.sparkSession,
        ((k, fit.size, fit.cost) for k, fit in fits.items()),
        _SWEEP_SCHEMA,
    )
    return costs.withColumn(
        "explained_share", 1 - F.try_divide("within_cost", F.lit(fits[1].cost))
    )


def refine_distance_bands(
    features: DataFrame, limits: Sequence[float] = BAND_LIMITS, iterations: int = 10
) -> DataFrame:
    """Run k-means initialized with distance bands and return the segment profiles. The result is deterministic."""
    band = sum((F.col("trip_distance") > limit).cast("int") for limit in limits)
    return (
        kmeans.refine(features, FEATURES, band, iterations)
        .groupBy("cluster")
        .agg(*aliased_exprs(**_PROFILE_AGGREGATES))
    )
