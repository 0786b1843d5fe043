"""Test k-means and trip segmentation against a reference implementation of Lloyd's algorithm."""

import numpy as np
import pytest

from farehouse.analytics import queries, segments
from farehouse.analytics.segments import BAND_LIMITS
from farehouse.operators import kmeans
from farehouse.operators.modeling import build_fact_from_raw
from farehouse.sources.literals import create_literal_df
from farehouse.sources.schemas import DOUBLE, TRIP_CLUSTERS, columns
from tests.brute_force import (
    cluster_means,
    k_means,
    assign_clusters,
    standardize,
    within_cost,
)
from tests.builders import FEBRUARY, JANUARY, create_trips_df, make_trip
from tests.compare import assert_same_rows, query_trip_layers, to_pandas, values

FEATURES = list(segments.FEATURES)
AVERAGES = ["avg_trip_distance", "avg_fare", "avg_trip_duration_minutes"]
CENTERS = ["center_distance", "center_fare", "center_minutes"]


def get_trips_with_finite_features(extract, delivery="first"):
    trips = query_trip_layers(
        f"SELECT * FROM all_valid WHERE delivery = '{delivery}'", extract
    )[["trip_id", *FEATURES]]
    return trips[np.isfinite(trips[FEATURES]).all(axis=1)]


def fit_baseline_clusters(points):
    return k_means(
        standardize(points), np.searchsorted(BAND_LIMITS, points[:, 0]), iterations=10
    )


def compute_cost_threshold(points):
    return 1.05 * within_cost(standardize(points), fit_baseline_clusters(points))


@pytest.fixture(params=["medium_extract", "odd_extract", "non_finite_extract"])
def extract(request):
    return request.getfixturevalue(request.param)


def test_trips_are_assigned_to_converged_clusters_ordered_by_distance(spark, extract):
    labelled = to_pandas(queries.trip_clusters_kmeans(spark, extract))
    points = labelled[FEATURES].to_numpy()
    labels = labelled.cluster.to_numpy()

    assert_same_rows(
        labelled[["trip_id", *FEATURES]], get_trips_with_finite_features(extract)
    )
    assert set(labels) == {0, 1, 2, 3} and np.all(
        np.diff(cluster_means(points, labels)[:, 0]) >= 0
    )
    assert np.mean(k_means(standardize(points), labels, iterations=1) == labels) >= 0.99
    assert within_cost(standardize(points), labels) <= compute_cost_threshold(points)


def test_refined_bands_match_ten_lloyd_iterations(spark, extract):
    points = get_trips_with_finite_features(extract)[FEATURES].to_numpy()
    labels = fit_baseline_clusters(points)
    expected = [
        (
            label,
            int(np.sum(labels == label)),
            *points[labels == label].mean(axis=0).tolist(),
        )
        for label in np.unique(labels).tolist()
    ]
    assert_same_rows(queries.cluster_refine_bands(spark, extract), expected)


def test_cluster_profiles_cover_all_trips_with_finite_features(
    spark, non_finite_extract
):
    points = get_trips_with_finite_features(non_finite_extract)[FEATURES].to_numpy()
    profiles = to_pandas(
        queries.cluster_profiles(spark, non_finite_extract)
    ).sort_values("cluster")
    labels = assign_clusters(
        standardize(points), standardize(profiles[AVERAGES].to_numpy(), like=points)
    )

    assert {profiles.trip_count.sum(), *profiles.total_trips} == {len(points)}
    assert np.average(
        profiles[AVERAGES], axis=0, weights=profiles.trip_count
    ) == pytest.approx(points.mean(axis=0))
    assert list(profiles.trip_count) == pytest.approx(
        np.bincount(labels), abs=0.01 * len(points)
    )
    assert profiles.within_cost.sum() == pytest.approx(
        within_cost(standardize(points), labels), rel=0.01
    )
    assert profiles.within_cost.sum() <= compute_cost_threshold(points)


def test_sweep_cost_is_non_increasing_and_bounded_by_distance_quantile_baseline(
    spark, small_extract
):
    points = (
        get_trips_with_finite_features(small_extract)
        .sort_values("trip_distance")[FEATURES]
        .to_numpy()
    )
    sweep = (
        to_pandas(queries.cluster_count_sweep(spark, small_extract))
        .set_index("cluster_count")
        .sort_index()
    )
    costs = sweep.within_cost

    assert list(sweep.index) == list(range(1, 9)) and set(sweep.trip_count) == {
        len(points)
    }
    assert (
        costs[1] == pytest.approx(points.size)
        and costs.is_monotonic_decreasing
        and costs[4] <= compute_cost_threshold(points)
    )
    assert list(sweep.explained_share) == pytest.approx(list(1 - costs / costs[1]))
    assert costs[4] == pytest.approx(
        to_pandas(queries.cluster_profiles(spark, small_extract)).within_cost.sum()
    )
    for k in range(2, 9):
        assert costs[k] <= within_cost(
            standardize(points), np.arange(len(points)) * k // len(points)
        )


def test_new_month_is_labelled_using_training_scaling_and_centers(spark, odd_extract):
    training_points = get_trips_with_finite_features(odd_extract)[FEATURES].to_numpy()
    labelled = to_pandas(queries.cluster_label_new_month(spark, odd_extract))
    centers = labelled[["cluster", *CENTERS]].drop_duplicates().sort_values("cluster")
    scaled = [
        standardize(pdf.to_numpy(), like=training_points)
        for pdf in (labelled[FEATURES], centers[CENTERS])
    ]

    assert_same_rows(
        labelled[["trip_id", *FEATURES]],
        get_trips_with_finite_features(odd_extract, "extended"),
    )
    assert centers.cluster.is_unique and centers.center_distance.is_monotonic_increasing
    assert list(labelled.cluster) == list(
        centers.cluster.iloc[assign_clusters(*scaled)]
    )


def test_scatter_points_match_sampled_trips_and_cluster_labels(spark, medium_extract):
    points = to_pandas(queries.cluster_scatter_points(spark, medium_extract))
    published = to_pandas(queries.trip_clusters_kmeans(spark, medium_extract))
    assert_same_rows(
        points.drop(columns="cluster"), queries.trip_sample(spark, medium_extract)
    )
    assert set(zip(points.trip_id, points.cluster)) <= set(
        zip(published.trip_id, published.cluster)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.trip_clusters_kmeans,
        queries.cluster_label_new_month,
        queries.cluster_refine_bands,
    ],
)
def test_segments_are_empty_without_valid_trips(spark, rejected_extract, query):
    assert query(spark, rejected_extract).isEmpty()


@pytest.mark.parametrize(
    ("points", "labels"),
    [
        ([(1, 7), (2, 7), (101, 7), (102, 7), (201, 7), (202, 7)], [0, 0, 1, 1, 2, 2]),
        ([(1, 1), (2, 1), (50, 1), (51, 1), (1e6, 1)], [0, 0, 1, 1, 2]),
        ([(3, 5)] * 50 + [(3, 1)], [1] * 50 + [0]),
        ([(0.1, 0.1)] * 3, [0, 0, 0]),
    ],
    ids=[
        "constant feature",
        "one extreme row",
        "fewer points than clusters",
        "all equal",
    ],
)
def test_kmeans_handles_degenerate_input(spark, points, labels):
    df = create_literal_df(spark, points, columns(x=DOUBLE, y=DOUBLE))
    model = kmeans.fit(df, ["x", "y"], [3], starts=10, seed=1)[3].model
    assert [row.cluster for row in model.label(df).collect()] == labels


def test_kmeans_restarts_converge_and_fit_selects_lowest_cost(spark):
    points = np.random.default_rng(6).normal(size=(300, 2))
    df = create_literal_df(spark, points, columns(x=DOUBLE, y=DOUBLE))
    scaled = standardize(points)
    fits = kmeans.fit_with_restarts(df, ["x", "y"], [5], starts=10, seed=1)[5]

    assert len(fits) == 10 and len({round(fit.cost, 6) for fit in fits}) > 5
    for fit in fits:
        labels = assign_clusters(scaled, fit.model.centers)
        assert fit.converged and list(k_means(scaled, labels, iterations=1)) == list(
            labels
        )
        assert (fit.size, fit.cost) == (
            len(points),
            pytest.approx(within_cost(scaled, labels)),
        )
    best_fit = kmeans.fit(df.coalesce(1), ["x", "y"], [5], starts=10, seed=1)[5]
    assert best_fit.cost == pytest.approx(min(fit.cost for fit in fits))


def test_kmeans_converges_in_fewer_passes_than_lloyd_on_heavy_tailed_data(
    spark, monkeypatch
):
    points = np.random.default_rng(3).lognormal(0, 0.8, (20_000, 1))
    df = spark.createDataFrame(points.tolist(), "x double").coalesce(1).cache()
    scaled = standardize(points)
    original_assign = kmeans._assign
    center_history = []

    def spy_assign(points, models, previous=None):
        center_history.append(models[0])
        return original_assign(points, models, previous)

    def run_lloyd(centers):
        labels = assign_clusters(scaled, centers)
        passes = 2
        while (
            np.mean((next_labels := k_means(scaled, labels, iterations=1)) != labels)
            > kmeans.TOLERANCE
        ):
            labels, passes = next_labels, passes + 1
        return passes, within_cost(scaled, labels)

    monkeypatch.setattr(kmeans, "_assign", spy_assign)
    fit = kmeans.fit(df, ["x"], [4], starts=1, seed=1)[4]
    df.unpersist()

    baseline_passes, baseline_cost = run_lloyd(center_history[0])
    assert (
        len(center_history) < 0.75 * baseline_passes
        and fit.cost <= 1.001 * baseline_cost
    )
    assert fit.converged and run_lloyd(fit.model.centers) == (
        2,
        pytest.approx(fit.cost),
    )


def test_kmeans_reports_non_convergence_at_max_iterations(spark, monkeypatch, caplog):
    monkeypatch.setattr(kmeans, "MAX_ITERATIONS", 1)
    df = create_literal_df(
        spark,
        np.random.default_rng(6).normal(size=(300, 2)),
        columns(x=DOUBLE, y=DOUBLE),
    )
    assert not kmeans.fit(df, ["x", "y"], [5], starts=2, seed=1)[5].converged
    assert "2 k-means starts did not converge" in caplog.text


def test_publish_segments_reuses_model_when_refit_is_disabled(spark, lake, zones):
    def load_month(month, distances):
        trips = [make_trip(month, trip_distance=miles) for miles in distances]
        lake.fact.put_months(build_fact_from_raw(create_trips_df(spark, trips), zones))

    load_month(JANUARY, [1, 10, 20, 30])
    segments.publish_segments(lake)
    load_month(FEBRUARY, [11, 500, 900])

    assert segments.publish_segments(lake, refit=False) == 7
    assert values(lake.trip_clusters.read(), "cluster") == [0, 1, 1, 2, 3, 3, 3]


def test_segment_report_reflects_published_table_and_counts_duplicates(spark, lake):
    def build_report(*rows):
        lake.trip_clusters.overwrite(
            create_literal_df(spark, [("same id", *row) for row in rows], TRIP_CLUSTERS)
        )
        return segments.build_segment_report(lake.trip_clusters.read())

    trend = np.poly1d(np.polyfit([1, 1, 4, 10], [5, 5, 11, 40], 1))
    assert_same_rows(
        build_report(
            (1.0, 5.0, 4.0, 0),
            (1.0, 5.0, 6.0, 0),
            (4.0, 11.0, 14.0, 0),
            (10.0, 40.0, 30.0, 1),
        ),
        [
            (0, 1.0, 5.0, 2, trend(1), 3, 2.0, 7.0, 8.0),
            (0, 4.0, 11.0, 1, trend(4), 3, 2.0, 7.0, 8.0),
            (1, 10.0, 40.0, 1, trend(10), 1, 10.0, 40.0, 30.0),
        ],
    )
    no_trend_df = build_report((2.0, 9.0, 7.0, 0))
    assert_same_rows(no_trend_df, [(0, 2.0, 9.0, 1, None, 1, 2.0, 9.0, 7.0)])
    assert (
        no_trend_df.schema["trend_fare"].dataType == DOUBLE and build_report().isEmpty()
    )
