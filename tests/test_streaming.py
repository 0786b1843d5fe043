"""Test streaming jobs across micro-batches, restarts and replays."""

from dataclasses import replace
from datetime import date, datetime
from math import nan
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from farehouse.operators.cleaning import quarantine_rows, silver_rows
from farehouse.operators.dedupe import drop_lineage_columns
from farehouse.plans.bronze import land_month
from farehouse.sources.extract import Extract
from farehouse.sources.schemas import RAW_TRIP, STRING, columns, concat_schemas
from farehouse.streaming import arrivals, layers, metrics
from farehouse.streaming.jobs import run_streams
from farehouse.streaming.sinks import CATCH_UP
from tests.builders import (
    AUGUST,
    FEBRUARY,
    JANUARY,
    list_data_files,
    write_raw_file,
    make_trips_with_fares,
    create_trips_df,
    make_trip,
)
from tests.compare import assert_same_rows, values


def run_available_now(lake, *jobs, settings=CATCH_UP):
    return run_streams(lake, jobs, settings)


def crash_after(monkeypatch, module, function_name):
    """Patch a write function to fail the stream after writing but before the micro-batch is committed."""
    original_write = getattr(module, function_name)

    def write_and_crash(*args, **kwargs):
        original_write(*args, **kwargs)
        raise OSError("The machine is gone.")

    monkeypatch.setattr(module, function_name, write_and_crash)


def test_bronze_ingests_each_file_once_when_started_on_empty_source(lake):
    run_available_now(lake, "bronze")
    write_raw_file(lake.landing, JANUARY, make_trips_with_fares(JANUARY, 1, 1, -2), "a")
    run_available_now(lake, "bronze")
    write_raw_file(lake.landing, JANUARY, make_trips_with_fares(JANUARY, 1), "b")
    write_raw_file(lake.landing, AUGUST, make_trips_with_fares(AUGUST, 3), "c")
    run_available_now(lake, "bronze", settings=replace(CATCH_UP, files_per_batch=1))

    assert [
        Path(file).stem for file in values(lake.bronze.read([JANUARY]), "source_file")
    ] == ["a", "a", "a", "b"]
    assert values(lake.bronze.read([AUGUST]), "fare_amount") == [3]


def test_running_stream_discovers_new_month_partitions(lake):
    query = layers.start_bronze(lake, replace(CATCH_UP, every="200 milliseconds"))
    try:
        for month in (JANUARY, FEBRUARY):
            lake.landing.deliver_trips(create_trips_df(lake.spark, [make_trip(month)]))
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(lake.bronze.read(), "month") == [1, 2]


def test_chained_streams_propagate_rows_when_started_on_empty_source(
    spark, lake, zones
):
    settings = replace(CATCH_UP, every="200 milliseconds")
    queries = [
        start_stream(lake, settings)
        for start_stream in (arrivals.start_distinct_trips, layers.start_silver)
    ]
    try:
        lake.landing.deliver_trips(create_trips_df(spark, [make_trip(), make_trip()]))
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert_same_rows(
        drop_lineage_columns(lake.silver.read()),
        silver_rows(create_trips_df(spark, [make_trip()]), zones),
    )


def test_stream_rejects_table_written_by_batch_job(lake):
    write_raw_file(lake.landing, JANUARY, [make_trip()])
    land_month(lake)
    with pytest.raises(RuntimeError, match="batch jobs"):
        layers.start_bronze(lake)


def test_batch_job_rejects_table_written_by_stream(lake):
    write_raw_file(lake.landing, JANUARY, [make_trip()])
    run_available_now(lake, "bronze")
    with pytest.raises(RuntimeError, match="belongs to a stream"):
        land_month(lake)


def test_silver_and_quarantine_match_batch_results_with_redelivered_rows(
    spark, lake, zones
):
    first_batch = [
        make_trip(extra=0.0),
        make_trip(trip_distance=nan),
        make_trip(store_and_fwd_flag=""),
        make_trip(store_and_fwd_flag=None),
        make_trip(tpep_pickup_datetime=None),
        make_trip(pickup=datetime(2099, 1, 1)),
    ]
    second_batch = [
        *first_batch,
        make_trip(extra=-0.0),
        make_trip(day=1),
        make_trip(day=1),
        make_trip(fare_amount=-1.0),
    ]
    for file_index, trips in enumerate([first_batch, second_batch]):
        write_raw_file(lake.landing, JANUARY, trips, str(file_index))
        run_available_now(lake, "silver", "quarantine")

    raw_df = create_trips_df(spark, first_batch + second_batch)
    assert_same_rows(
        drop_lineage_columns(lake.silver.read()), silver_rows(raw_df, zones)
    )
    assert_same_rows(
        drop_lineage_columns(lake.quarantine.read()), quarantine_rows(raw_df, zones)
    )


def test_silver_and_quarantine_match_batch_results_with_extended_schema(
    spark, lake, odd_extract
):
    extract = Extract(spark, odd_extract)
    raw_df = extract.trips("extended_trips")
    trips_df = raw_df.union(raw_df.fillna({"dispatch_note": "differs only here"}))
    lake.landing.deliver_lookup("zone_lookup", extract.zones())
    lake.landing.deliver_trips(trips_df)

    run_available_now(
        lake,
        "silver",
        "quarantine",
        settings=replace(CATCH_UP, layout=trips_df.drop("year", "month").schema),
    )

    assert_same_rows(
        drop_lineage_columns(lake.silver.read()), silver_rows(trips_df, extract.zones())
    )
    assert_same_rows(
        drop_lineage_columns(lake.quarantine.read()),
        quarantine_rows(trips_df, extract.zones()),
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [("bronze", "bronze"), ("silver", "silver"), ("fact", "live_fact")],
)
def test_undeclared_column_fails_stream_until_added_to_schema(lake, job, table):
    write_raw_file(lake.landing, JANUARY, [make_trip(day=1)], "narrow")
    run_available_now(lake, job)
    write_raw_file(lake.landing, JANUARY, [make_trip(day=2)], "wide", note=["new"])
    with pytest.raises(StreamingQueryException, match=r"undeclared columns \['note'\]"):
        run_available_now(lake, job)

    run_available_now(
        lake,
        job,
        settings=replace(
            CATCH_UP, layout=concat_schemas(RAW_TRIP, columns(note=STRING))
        ),
    )
    assert values(getattr(lake, table).read(), "note") == [None, "new"]


def test_deduplication_is_idempotent_on_replay_without_per_trip_state(
    lake, monkeypatch
):
    write_raw_file(
        lake.landing,
        JANUARY,
        make_trips_with_fares(JANUARY, *range(50)) + [make_trip()] * 30_000,
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_after(patch, arrivals, "insert_missing")
        run_available_now(lake, "silver")
    silver_query, daily_query = run_available_now(lake, "silver", "daily-metrics")

    assert lake.distinct_trips.read().count() == lake.silver.read().count() == 50
    assert not silver_query.lastProgress.stateOperators
    assert [
        state.numRowsUpdated for state in daily_query.lastProgress.stateOperators
    ] == [1]


def test_daily_metrics_include_late_trips_without_double_counting_on_replay(
    lake, monkeypatch
):
    write_raw_file(
        lake.landing, JANUARY, [make_trip(JANUARY, fare_amount=1.0)], "early"
    )
    write_raw_file(lake.landing, FEBRUARY, [make_trip(FEBRUARY)])
    run_available_now(lake, "daily-metrics")

    write_raw_file(lake.landing, JANUARY, make_trips_with_fares(JANUARY, 1, 3), "late")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_after(patch, metrics, "upsert")
        run_available_now(lake, "daily-metrics")
    run_available_now(lake, "daily-metrics")

    daily_metrics_df = lake.live_daily_metrics.read().select(
        "pickup_date", "trip_count", "avg_fare"
    )
    assert_same_rows(
        daily_metrics_df, [(date(2026, 1, 5), 2, 2.0), (date(2026, 2, 5), 1, 10.0)]
    )


def test_trip_is_counted_in_four_sliding_windows_across_month_boundary(lake):
    for file_index in range(2):
        write_raw_file(
            lake.landing,
            JANUARY,
            [
                make_trip(
                    pickup=datetime(2026, 1, 1), pulocationid=3, vendorid=file_index
                )
            ],
            str(file_index),
        )
        run_available_now(lake, "borough-demand")

    window_starts = [
        *(datetime(2025, 12, 31, 23, minute) for minute in (15, 30, 45)),
        datetime(2026, 1, 1),
    ]
    demand_df = lake.live_borough_demand.read().select(
        "window_start", "borough", "trip_count"
    )
    assert_same_rows(demand_df, [(start, None, 2) for start in window_starts])


def test_later_valid_rows_clear_vendor_alert(lake):
    for file_name, fares, is_alert in [
        ("a", (1, 2, 3, -1, -2), True),
        ("b", (-1, 4, 5, 6, 7, 8), False),
    ]:
        write_raw_file(
            lake.landing, JANUARY, make_trips_with_fares(JANUARY, *fares), file_name
        )
        run_available_now(lake, "vendor-alerts")
        assert values(lake.live_vendor_alerts.read(), "is_alert") == [is_alert]


def test_correction_takes_precedence_despite_out_of_order_arrival_and_replay(
    lake, monkeypatch
):
    write_raw_file(lake.corrections, JANUARY, [make_trip(day=1, extra=9.0)])
    run_available_now(lake, "fact")

    write_raw_file(
        lake.landing,
        JANUARY,
        [
            make_trip(day=1, extra=1.0),
            make_trip(day=2, extra=3.0),
            make_trip(day=2, extra=2.0),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_after(patch, layers, "upsert_by_precedence")
        run_available_now(lake, "fact")
    run_available_now(lake, "fact")

    assert_same_rows(
        lake.live_fact.read().select("delivery", "extra"),
        [("reissue", 9.0), ("first", 2.0)],
    )


def test_correction_rewrites_only_affected_date_partition(lake):
    write_raw_file(
        lake.landing,
        JANUARY,
        [make_trip(day=day, vendorid=vendor) for day in (1, 2, 3) for vendor in (1, 2)],
    )
    run_available_now(lake, "fact")
    files_before = list_data_files(lake.live_fact.path)

    write_raw_file(lake.corrections, JANUARY, [make_trip(day=2, extra=9.0)])
    run_available_now(lake, "fact")

    assert {
        file.parent.name for file in files_before ^ list_data_files(lake.live_fact.path)
    } == {"pickup_date=2026-01-02"}
    assert values(lake.live_fact.read(), "extra") == [0, 0, 0, 0, 0, 9]


def test_starting_stream_preserves_session_config(spark, lake):
    conf_before = spark.conf.getAll
    run_available_now(lake, "bronze", settings=replace(CATCH_UP, state_partitions=7))
    assert spark.conf.getAll == conf_before
