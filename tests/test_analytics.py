"""Test estimates and models against exact results, brute-force references and a holdout month."""

from math import inf, nan

import numpy as np
import pandas as pd
import pytest

from farehouse.analytics import anomalies, estimates, fares, queries
from farehouse.months import Month
from farehouse.operators.modeling import build_fact_from_raw
from tests import brute_force
from tests.builders import AUGUST, FEBRUARY, JANUARY, create_trips_df, make_trip
from tests.compare import assert_same_rows, query_trip_layers, to_pandas

NEW_TRIPS_SQL = "SELECT * FROM all_valid WHERE delivery = 'extended'"


@pytest.mark.parametrize("extract", ["odd_extract", "medium_extract"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, extract):
    data_dir = request.getfixturevalue(extract)
    trips = query_trip_layers(
        "SELECT *, strftime(pickup, '%Y-%m') AS period FROM valid_trips", data_dir
    )
    trips_by_period = {"all": trips, **dict(list(trips.groupby("period")))}
    estimated = queries.approx_distinct_trips(spark, data_dir).collect()

    assert sorted(row.period_label for row in estimated) == sorted(trips_by_period)
    for label, trip_count, approx_trips, approx_routes in estimated:
        period_trips = trips_by_period[label]
        assert trip_count == len(period_trips)
        assert approx_trips == pytest.approx(period_trips.trip_id.nunique(), rel=0.02)
        assert approx_routes == pytest.approx(
            period_trips.groupby(["pulocationid", "dolocationid"]).ngroups, rel=0.02
        )


def test_sketch_refresh_updates_only_requested_months(spark, lake, zones):
    lake.fact.put_months(
        build_fact_from_raw(
            create_trips_df(
                spark, [make_trip(AUGUST), make_trip(JANUARY), make_trip(FEBRUARY)]
            ),
            zones,
        )
    )
    estimates.refresh_sketches(lake)
    updated_trips = [
        make_trip(month, dolocationid=zone)
        for month in (JANUARY, FEBRUARY)
        for zone in (1, 2)
    ]
    lake.fact.overwrite(
        build_fact_from_raw(create_trips_df(spark, updated_trips), zones)
    )

    estimates.refresh_sketches(lake, [AUGUST, JANUARY])

    expected = [("2026-01", 2, 2, 2), ("2026-02", 1, 1, 1), ("all", 3, 3, 2)]
    assert_same_rows(estimates.distinct_estimates(lake.trip_sketches.read()), expected)


@pytest.mark.parametrize(
    "extract", ["odd_extract", "non_finite_extract", "medium_extract"]
)
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, extract
):
    data_dir = request.getfixturevalue(extract)
    trips = query_trip_layers(
        "SELECT *, coalesce(pickup_borough, '') AS borough FROM valid_trips", data_dir
    )
    quantiles = queries.approx_trip_quantiles(spark, data_dir).collect()

    assert len(quantiles) == 9 * trips.borough.nunique()
    for borough, measure, percent, trip_count, value in quantiles:
        sorted_values = np.sort(trips[measure][trips.borough == (borough or "")])
        lower_rank, upper_rank = (
            np.searchsorted(sorted_values, value, side) for side in ("left", "right")
        )
        tolerance = 0.002 * trip_count + 1
        assert trip_count == len(sorted_values) and lower_rank < upper_rank
        assert (
            lower_rank - tolerance
            <= percent / 100 * trip_count
            <= upper_rank + tolerance
        )


def test_tariffs_match_least_squares_fit(spark, non_finite_extract):
    metered_trips = query_trip_layers(
        f"SELECT * FROM valid_trips WHERE ratecodeid = 1 AND {fares.TYPICAL_TRIP_FILTER}",
        non_finite_extract,
    )
    expected = []
    for year_month, trips in metered_trips.groupby("year_month"):
        design_matrix = np.column_stack(
            [np.ones(len(trips)), trips.trip_distance, trips.trip_duration_minutes]
        )
        coefficients = np.linalg.lstsq(design_matrix, trips.fare_amount, rcond=None)[0]
        rmse = np.sqrt(
            np.mean(np.square(design_matrix @ coefficients - trips.fare_amount))
        )
        expected.append((int(year_month), len(trips), *coefficients, rmse))
    assert_same_rows(queries.fare_model_by_month(spark, non_finite_extract), expected)


def test_tariff_is_null_for_collinear_or_constant_features(spark, zones):
    def make_metered_trips(month, *features):
        return [
            make_trip(month, trip_distance=d, minutes=t, fare_amount=3 + 2 * d + t / 2)
            for d, t in features
        ]

    trips = [
        *make_metered_trips(AUGUST, (1, 4), (2, 16), (4, 8), (8, 32)),
        make_trip(AUGUST, ratecodeid=1.5, fare_amount=99.0),
        *make_metered_trips(JANUARY, (1, 5), (2, 10), (3, 15)),
        *make_metered_trips(FEBRUARY, (0.1, 5), (0.1, 7), (0.1, 15)),
    ]
    august, *other_months = sorted(
        fares.estimate_monthly_tariffs(create_trips_df(spark, trips), zones).collect()
    )
    assert tuple(august) == pytest.approx((202508, 4, 3, 2, 0.5, 0), abs=1e-6)
    assert other_months == [
        (year_month, 3, None, None, None, None) for year_month in (202601, 202602)
    ]


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([(1, 7), (3, 7), (inf, 1), (2, nan)], (2, 0.0, 7.0, 1.0)),
        ([(0.1, 1), (0.1, 2), (0.1, 4)], (3, None, None, None)),
    ],
    ids=["constant fare", "constant distance"],
)
def test_degenerate_trend_lines(spark, points, expected):
    trips_df = create_trips_df(
        spark,
        [make_trip(trip_distance=miles, fare_amount=fare) for miles, fare in points],
    )
    assert_same_rows(fares.fare_distance_trend(trips_df), [expected])


@pytest.mark.parametrize("extract", ["small_extract", "medium_extract"])
def test_duration_model_outperforms_linear_distance_baseline(spark, request, extract):
    data_dir = request.getfixturevalue(extract)
    train = query_trip_layers("SELECT * FROM valid_trips", data_dir)
    holdout = query_trip_layers(NEW_TRIPS_SQL, data_dir)
    baseline = np.polyval(
        np.polyfit(train.trip_distance, train.trip_duration_minutes, 1),
        holdout.trip_distance,
    )
    predictions = to_pandas(queries.trip_duration_model(spark, data_dir))

    mae = np.mean(
        np.abs(predictions.predicted_minutes - predictions.trip_duration_minutes)
    )
    assert mae < np.mean(np.abs(baseline - holdout.trip_duration_minutes))


@pytest.mark.parametrize("extract", ["odd_extract", "non_finite_extract"])
def test_predicts_finite_duration_for_every_new_trip(spark, request, extract):
    data_dir = request.getfixturevalue(extract)
    predictions = to_pandas(queries.trip_duration_model(spark, data_dir))
    observed_columns = ["trip_id", "trip_duration_minutes"]
    assert_same_rows(
        predictions[observed_columns],
        query_trip_layers(NEW_TRIPS_SQL, data_dir)[observed_columns],
    )
    assert predictions.predicted_minutes.between(0, inf, inclusive="left").all()


def hourly_pickups(data_dir, delivery):
    """Return zero-filled trip counts per borough and hour for the months in a delivery."""
    boroughs = query_trip_layers(
        "SELECT DISTINCT coalesce(borough, '') AS borough FROM zone_lookup", data_dir
    ).borough
    months = query_trip_layers(
        f"SELECT * FROM month_counts WHERE delivery = '{delivery}'", data_dir
    )
    periods = [
        pd.Period(str(Month(*month)))
        for month in zip(months.source_year, months.source_month)
    ]
    hours = [
        hour
        for period in periods
        for hour in pd.date_range(period.start_time, period.end_time, freq="h")
    ]
    trips = query_trip_layers(
        f"SELECT * FROM all_valid WHERE delivery = '{delivery}'", data_dir
    )
    counts = trips.groupby(
        [trips.pickup_borough.fillna(""), trips.pickup.dt.floor("h")]
    ).size()
    full_index = pd.MultiIndex.from_product(
        [boroughs, hours], names=["borough", "hour_start"]
    )
    hourly = (
        counts.reindex(full_index, fill_value=0)
        .rename("actual_trips")
        .sort_index()
        .reset_index()
    )
    return hourly.assign(slot=hourly.hour_start.dt.strftime("%a %H"))


@pytest.mark.parametrize("extract", ["odd_extract", "medium_extract"])
def test_forecast_outperforms_hour_of_week_mean_baseline(spark, request, extract):
    data_dir = request.getfixturevalue(extract)
    baseline = (
        hourly_pickups(data_dir, "first")
        .groupby(["borough", "slot"])
        .actual_trips.mean()
        .rename("usual")
    )
    actual = hourly_pickups(data_dir, "extended").join(baseline, on=["borough", "slot"])
    forecast = to_pandas(queries.borough_demand_forecast(spark, data_dir)).fillna(
        {"borough": ""}
    )

    observed_columns = ["borough", "hour_start", "actual_trips"]
    assert_same_rows(forecast[observed_columns], actual[observed_columns])
    assert forecast.forecast_trips.between(0, inf, inclusive="left").all()
    mse = np.mean(np.square(forecast.forecast_trips - forecast.actual_trips))
    assert mse < np.mean(np.square(actual.usual - actual.actual_trips))


@pytest.mark.parametrize("extract", ["odd_extract", "rejected_extract"])
def test_zone_ranks_match_reference_pagerank(spark, request, extract):
    data_dir = request.getfixturevalue(extract)
    zone_ids = np.sort(
        query_trip_layers("SELECT * FROM zone_lookup", data_dir).locationid
    )
    trips = query_trip_layers("SELECT * FROM valid_trips", data_dir)
    flows = np.zeros((len(zone_ids), len(zone_ids)), dtype=int)
    np.add.at(
        flows,
        (
            np.searchsorted(zone_ids, trips.pulocationid),
            np.searchsorted(zone_ids, trips.dolocationid),
        ),
        1,
    )

    expected = (
        zone_ids,
        flows.sum(axis=1),
        flows.sum(axis=0),
        brute_force.page_rank(flows, 20, 0.85),
    )
    assert_same_rows(
        queries.zone_flow_rank(spark, data_dir),
        zip(*(column.tolist() for column in expected)),
    )


def test_flags_only_injected_anomalies(spark, zones):
    def make_priced_trip(miles, minutes, fare, tip=2.0, surcharge=3.0):
        total = fare + tip + surcharge
        return make_trip(
            trip_distance=miles,
            minutes=minutes,
            fare_amount=fare,
            tip_amount=tip,
            total_amount=total,
        )

    samples = np.random.default_rng(5).uniform((1, 3), (8, 6), (300, 2))
    normal_trips = [
        make_priced_trip(miles, miles * pace, 4 + 3 * miles) for miles, pace in samples
    ]
    # Synthetic anomalies, keyed by a distance that no normal trip has.
    injected = {
        0.01: (
            make_priced_trip(0.01, 1, 70),
            {"fare_for_distance_high", "fare_for_duration_high"},
        ),
        9.0: (make_priced_trip(9, 1440, 31), {"speed_low", "fare_for_duration_low"}),
        10.0: (make_priced_trip(10, 45, 34, tip=300), {"tip_share_high"}),
        11.0: (make_priced_trip(11, 50, 37, surcharge=80), {"surcharges_high"}),
    }
    fact_df = build_fact_from_raw(
        create_trips_df(spark, normal_trips + [row for row, _ in injected.values()]),
        zones,
    )

    detected = (
        anomalies.score_trips(fact_df, anomalies.compute_signal_baselines(fact_df))
        .where("is_anomaly")
        .collect()
    )
    assert sorted(row.trip_distance for row in detected) == sorted(injected)
    assert all(row.main_signal in injected[row.trip_distance][1] for row in detected)


@pytest.mark.parametrize("extract", ["odd_extract", "non_finite_extract"])
def test_scores_every_valid_trip_with_low_anomaly_rate(spark, request, extract):
    data_dir = request.getfixturevalue(extract)
    scored = to_pandas(queries.trip_anomaly_scores(spark, data_dir))
    assert sorted(scored.trip_id) == sorted(
        query_trip_layers("SELECT * FROM valid_trips", data_dir).trip_id
    )
    assert scored.anomaly_score.between(0, np.inf, inclusive="left").all()
    assert (
        scored.is_anomaly[~np.isfinite(scored.fare_amount)].all()
        and 0 < scored.is_anomaly.mean() < 0.05
    )
