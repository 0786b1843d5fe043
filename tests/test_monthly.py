"""Test monthly pipeline runs: quality gates, retries, the run log and month removal."""

from datetime import date, datetime

import pytest

from farehouse.operators import dataset_tests
from farehouse.plans import gold, monthly, quality
from farehouse.plans.monthly import (
    BACKFILL_RUN,
    RunOptions,
    Scope,
    remove_month,
    run_month,
    process_run_requests,
)
from farehouse.plans.run_log import FAILED, SUCCESS
from farehouse.sources import schemas
from farehouse.sources.landing import MissingDelivery
from farehouse.sources.literals import create_literal_df
from tests.builders import (
    AUGUST,
    FEBRUARY,
    JANUARY,
    write_raw_file,
    make_trips_with_fares,
    create_trips_df,
    make_trip,
)
from tests.compare import assert_same_rows, values


def make_flaky_step(num_failures, step):
    """Wrap `step` so that its first `num_failures` calls raise OSError."""
    errors = [OSError("The store is away.")] * num_failures

    def flaky_step(*args):
        if errors:
            raise errors.pop()
        return step(*args)

    return flaky_step


def test_scheduled_run_builds_all_models_and_logs_row_counts(lake):
    write_raw_file(
        lake.landing,
        JANUARY,
        make_trips_with_fares(JANUARY, 1, 1, 2, -3),
        dispatch_note=["a", "a", "b", None],
    )

    run = run_month(lake, run_date=date(2026, 5, 20), run_id="may")

    assert (run.month, run.status) == (JANUARY, SUCCESS)
    assert all(table.exists() for table in lake.models.values())
    assert values(lake.fact.read(), "dispatch_note") == ["a", "b"]
    (entry,) = lake.run_log.read().drop("run_date").collect()
    assert entry == (
        "may",
        *JANUARY,
        4,
        2,
        1,
        2,
        SUCCESS,
        pytest.approx(run.seconds, abs=0.006),
    )


@pytest.mark.parametrize(
    ("layer", "problem", "loaded_months"),
    [("silver", "do not reconcile", []), ("fact", "does not match", [JANUARY])],
)
def test_dropped_row_fails_run_at_next_quality_gate(
    lake, monkeypatch, layer, problem, loaded_months
):
    write_raw_file(lake.landing, JANUARY, make_trips_with_fares(JANUARY, 1, 2))
    table = lake.layers[layer]
    original_replace = table.replace_months
    monkeypatch.setattr(
        table,
        "replace_months",
        lambda df, months: original_replace(df.where("fare_amount = 1"), months),
    )

    run = run_month(lake, *JANUARY, options=RunOptions(Scope.MONTH))

    assert problem in run.problem
    assert lake.fact.months() == loaded_months
    assert values(lake.run_log.read(), "run_status") == [FAILED]


def test_month_failing_dataset_test_stays_loaded_and_fails_later_runs_only_at_full_scope(
    lake,
):
    write_raw_file(lake.landing, JANUARY, [make_trip(JANUARY, payment_type=9)])
    write_raw_file(lake.landing, FEBRUARY, [make_trip(FEBRUARY)])

    assert (
        "relationships on fact_trips.payment_type_id"
        in run_month(lake, *JANUARY).problem
    )
    assert run_month(lake, *FEBRUARY, options=RunOptions(Scope.MONTH)).succeeded
    assert not run_month(lake, *FEBRUARY).succeeded
    assert values(lake.daily_mart.read(), "trip_count") == [1, 1]


def test_incremental_tests_cover_all_months_but_scan_only_changed_partitions(
    spark, lake, zones, monkeypatch
):
    months_read = []
    original_summarize = dataset_tests.summarize

    def spy_summarize(df, *args):
        months_read.extend({file.split("/")[-2] for file in df.inputFiles()})
        return original_summarize(df, *args)

    def collect_failures():
        months_read.clear()
        results = quality.run_incremental_star_tests(lake).collect()
        assert_same_rows(results, quality.run_star_tests(lake))
        return {row.column_name: row.failures for row in results if not row.passed}

    monkeypatch.setattr(dataset_tests, "summarize", spy_summarize)
    monthly.load_history(
        lake,
        create_trips_df(
            spark, [make_trip(JANUARY, payment_type=code) for code in (1, 9)]
        ),
        zones,
    )
    gold.build_dimensions(lake)
    assert (collect_failures(), months_read) == (
        {"trip_id": 1, "payment_type_id": 1},
        ["month=1"],
    )

    monthly.load_history(lake, create_trips_df(spark, [make_trip(FEBRUARY)]), zones)
    assert (collect_failures(), months_read) == (
        {"trip_id": 1, "payment_type_id": 1},
        ["month=2"],
    )

    lake.dim_payment_type.overwrite(
        create_literal_df(spark, [(9, "App")], schemas.PAYMENT_TYPES)
    )
    assert (collect_failures(), months_read) == (
        {"trip_id": 1, "payment_type_id": 2},
        [],
    )

    remove_month(lake, *JANUARY)
    assert (collect_failures(), months_read) == ({"payment_type_id": 1}, [])

    gold.upsert_trips(lake, lake.fact.read().replace(1, 9, "payment_type_id"))
    assert (collect_failures(), months_read) == ({}, ["month=2"])


def test_step_is_attempted_three_times_and_failed_run_can_be_restarted(
    lake, monkeypatch
):
    write_raw_file(lake.landing, JANUARY, make_trips_with_fares(JANUARY, 1, -2))
    monkeypatch.setattr(
        lake.quarantine,
        "replace_months",
        make_flaky_step(5, lake.quarantine.replace_months),
    )

    with pytest.raises(OSError, match="away"):
        run_month(lake, *JANUARY, options=BACKFILL_RUN)
    assert (
        lake.silver.exists()
        and not lake.quarantine.exists()
        and not lake.run_log.exists()
    )

    assert run_month(lake, *JANUARY, options=BACKFILL_RUN).succeeded
    assert_same_rows(
        quality.count_layer_rows(lake, [JANUARY]), [(*JANUARY, 2, 1, 1, 1)]
    )


def test_data_quality_error_is_not_retried():
    calls = []

    def fail_quality_check():
        calls.append("called")
        raise quality.QualityFailure

    with pytest.raises(quality.QualityFailure):
        RunOptions().attempt(fail_quality_check)
    assert len(calls) == 1


def test_run_without_raw_files_raises_and_writes_nothing(lake):
    with pytest.raises(MissingDelivery):
        run_month(lake, *JANUARY)
    assert not any(table.exists() for table in (*lake.layers.values(), lake.run_log))


def test_requests_are_processed_in_order_and_reruns_are_idempotent(spark, lake):
    for month in (AUGUST, JANUARY):
        write_raw_file(lake.landing, month, make_trips_with_fares(month, 1, 1, -2))
    requests = [
        ("backfill", datetime(2026, 7, 1), *AUGUST),
        ("mistyped", datetime(2026, 9, 1), 2026, 13),
        ("again", datetime(2026, 8, 1), *JANUARY),
        ("unpublished", datetime(2026, 6, 1), None, None),
        ("scheduled", datetime(2026, 5, 1), None, None),
    ]

    runs = process_run_requests(
        lake, create_literal_df(spark, requests, schemas.RUN_REQUESTS)
    )

    assert [run.run_id for run in runs] == [
        "scheduled",
        "unpublished",
        "backfill",
        "again",
        "mistyped",
    ]
    assert [run.status for run in runs] == [SUCCESS, FAILED, SUCCESS, SUCCESS, FAILED]
    assert values(lake.run_log.read(), "run_id") == ["again", "backfill", "scheduled"]
    assert lake.fact.months() == [AUGUST, JANUARY]
    assert_same_rows(
        quality.count_layer_rows(lake, [AUGUST, JANUARY]),
        [(*AUGUST, 3, 1, 1, 1), (*JANUARY, 3, 1, 1, 1)],
    )


def test_removed_month_can_be_reloaded_from_raw_files(spark, lake, zones):
    write_raw_file(lake.landing, AUGUST, make_trips_with_fares(AUGUST, 1, -2))
    monthly.load_history(
        lake,
        create_trips_df(
            spark,
            make_trips_with_fares(AUGUST, 1, -2)
            + make_trips_with_fares(JANUARY, 3, -4),
        ),
        zones,
    )

    remove_month(lake, *AUGUST)
    assert [table.months() for table in lake.layers.values()] == [[JANUARY]] * 4

    run_month(lake, *AUGUST, options=BACKFILL_RUN)
    assert values(lake.fact.read(), "fare_amount") == [1, 3]


def test_reconciliation_allows_duplicates_but_fails_on_missing_fact_rows(
    spark, lake, zones
):
    monthly.load_history(
        lake, create_trips_df(spark, make_trips_with_fares(JANUARY, 1, 1, -2)), zones
    )
    quality.require_reconciled(lake, *JANUARY)

    lake.fact.empty_month(JANUARY)
    with pytest.raises(
        quality.QualityFailure, match="'silver_rows': 1.*'fact_rows': 0"
    ):
        quality.require_reconciled(lake, *JANUARY)
