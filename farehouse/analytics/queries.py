"""Analytics queries that run against an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.analytics import (
    anomalies,
    duration,
    estimates,
    fares,
    forecast,
    sampling,
    segments,
    zones,
)
from farehouse.months import collect_distinct_months
from farehouse.plans.lakehouse import Lakehouse
from farehouse.plans.trials import create_lake_with_fact
from farehouse.reports.star import Star
from farehouse.sources.extract import Extract
from farehouse.sources.scratch import materialize

NEW_MONTH = "extended_trips"


def _materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the clustering features of all valid trips so k-means does not repeat the cleaning on each pass."""
    return materialize(
        segments.trip_features(Star.from_extract(spark, data_dir).fact).drop("trip_id"),
        "features",
    )


def trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 5,000 trips for the scatter charts."""
    return sampling.sample_trips(
        Star.from_extract(spark, data_dir).fact.select("trip_id", *segments.FEATURES)
    )


def trip_sample_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample stratified by month and pickup borough."""
    return sampling.sample_by_borough(Star.from_extract(spark, data_dir))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips and routes per month and overall from stored monthly sketches."""
    table = Lakehouse.in_scratch(spark).trip_sketches
    table.overwrite(estimates.monthly_sketches(Star.from_extract(spark, data_dir).fact))
    return estimates.distinct_estimates(table.read())


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of fare, distance and duration per pickup borough."""
    return estimates.borough_quantiles(Star.from_extract(spark, data_dir))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter routes by share of all trips."""
    return estimates.frequent_routes(Star.from_extract(spark, data_dir).fact)


def trip_clusters_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the cluster table, which assigns each trip to a segment."""
    lake = create_lake_with_fact(Extract(spark, data_dir))
    segments.publish_segments(lake)
    return lake.trip_clusters.read()


def cluster_report_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scatter points, trend line and segment profiles from the published cluster table."""
    lake = create_lake_with_fact(Extract(spark, data_dir))
    segments.publish_segments(lake)
    return segments.build_segment_report(lake.trip_clusters.read())


def cluster_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the `trip_sample` trips for the segment scatter chart, using a model fitted on all trips."""
    features = materialize(
        segments.trip_features(Star.from_extract(spark, data_dir).fact), "features"
    )
    return segments.fit_segments(features).label(sampling.sample_trips(features))


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and average distance, fare and duration of each of the four segments."""
    features = _materialize_features(spark, data_dir)
    model = segments.fit_segments(features)
    return segments.segment_profiles(model.label(features), model.scaling)


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the explained variance for one to eight segments."""
    return segments.segment_count_sweep(_materialize_features(spark, data_dir))


def cluster_label_new_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label a new month's trips using a saved model fitted on earlier months."""
    model_table = Lakehouse.in_scratch(spark).segment_model
    segments.save_model(
        segments.fit_segments(_materialize_features(spark, data_dir)), model_table
    )
    new_trips = segments.trip_features(
        Star.from_extract(spark, data_dir, NEW_MONTH).fact
    )
    return segments.with_segment_centers(new_trips, segments.load_model(model_table))


def cluster_refine_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reproducible segment profiles from k-means initialized with four distance bands."""
    return segments.refine_distance_bands(_materialize_features(spark, data_dir))


def fare_distance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the fare-versus-distance trend line for the scatter chart."""
    return fares.fare_distance_trend(Star.from_extract(spark, data_dir).fact)


def fare_model_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's effective tariff."""
    extract = Extract(spark, data_dir)
    return fares.estimate_monthly_tariffs(extract.trips(), extract.zones())


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a new month's trip durations using a model fitted on earlier months."""
    model = duration.fit_duration_model(Star.from_extract(spark, data_dir))
    return duration.predict_durations(
        model, Star.from_extract(spark, data_dir, NEW_MONTH)
    )


def borough_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a new month's forecast and actual pickups per borough and hour."""
    extract = Extract(spark, data_dir)
    return forecast.forecast_demand(
        Star.from_extract(spark, data_dir),
        collect_distinct_months(extract.trips()),
        Star.from_extract(spark, data_dir, NEW_MONTH),
        collect_distinct_months(extract.trips(NEW_MONTH)),
        extract.holidays(),
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank in the trip flow graph."""
    return zones.flow_rank(Star.from_extract(spark, data_dir))


def zone_catchment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into catchment areas by their most frequent destinations."""
    return zones.catchment_groups(Star.from_extract(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly score and top-scoring signal for every valid trip."""
    fact = Star.from_extract(spark, data_dir).fact
    trips = materialize(
        fact.select(
            "trip_id",
            "rate_code_id",
            *segments.FEATURES,
            "tip_amount",
            "tolls_amount",
            "total_amount",
        ),
        "trips",
    )
    return anomalies.score_trips(trips, anomalies.compute_signal_baselines(trips))
