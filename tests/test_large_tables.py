"""Test that jobs on tables treated as large shuffle only candidate duplicates and rows that may be replaced."""

from math import nan

from farehouse.audits.deliveries import delivery_summary
from farehouse.audits.rejections import rule_failures
from farehouse.operators.cleaning import silver_rows
from farehouse.operators.sieve import BloomFilter
from farehouse.plans.upsert import upsert
from farehouse.sources.scratch import materialize
from farehouse.sources.tables import MonthlyTable
from farehouse.streaming.jobs import run_streams
from farehouse.streaming.sinks import StreamSettings
from tests.builders import create_trips_df, make_trip
from tests.compare import assert_same_rows, values
from tests.traffic import NUM_TRIPS, make_padded_trips, shuffles_few_trips


def make_overlapping_batches(spark):
    return make_padded_trips(spark).union(make_padded_trips(spark, NUM_TRIPS - 20))


def test_cleaning_limits_shuffle(spark, lake, zones):
    trips_df = make_overlapping_batches(spark)
    with shuffles_few_trips(spark):
        assert lake.silver.overwrite(silver_rows(trips_df, zones)) == 2 * NUM_TRIPS - 20


def test_keys_and_copy_counts_match_small_table_for_null_nan_and_negative_zero(
    spark, zones
):
    duplicates = [make_trip(vendorid=None), make_trip(extra=nan)] * 2 + [
        make_trip(day=2, extra=0.0),
        make_trip(day=2, extra=-0.0),
    ]
    trips_df = materialize(
        create_trips_df(spark, [*duplicates, make_trip(day=3, tip_amount=-0.0)]),
        "trips",
    )
    expected = silver_rows(trips_df, zones, with_copies=True).collect()
    with shuffles_few_trips(spark):
        assert_same_rows(silver_rows(trips_df, zones, with_copies=True), expected)


def test_deduplication_prefilters_on_column_subset_but_compares_all_columns(
    spark, zones, monkeypatch
):
    bloom_columns = []
    original_of_repeats = BloomFilter.of_repeats

    def spy_of_repeats(keys, store):
        bloom_columns.extend(keys.columns)
        return original_of_repeats(keys, store)

    monkeypatch.setattr(BloomFilter, "of_repeats", spy_of_repeats)
    trips_df = materialize(
        create_trips_df(
            spark,
            [
                make_trip(extra=1.0),
                make_trip(extra=2.0),
                make_trip(extra=2.0),
                make_trip(day=2),
            ],
        ),
        "trips",
    )
    with shuffles_few_trips(spark):
        counts_df = silver_rows(trips_df, zones, with_copies=True).select(
            "extra", "_copies"
        )
        assert_same_rows(counts_df, [(0.0, 1), (1.0, 1), (2.0, 2)])
    assert len(bloom_columns) == 5


def test_delivery_summary_limits_shuffle(spark):
    trips_df = make_overlapping_batches(spark)
    with shuffles_few_trips(spark):
        (summary,) = delivery_summary(trips_df).collect()
    assert (summary.row_count, summary.distinct_rows, summary.amount_sum) == (
        2 * NUM_TRIPS,
        2 * NUM_TRIPS - 20,
        24 * NUM_TRIPS,
    )


def test_streaming_deduplication_limits_shuffle(spark, lake):
    for start_id in (0, NUM_TRIPS - 20):
        trips_df = make_padded_trips(spark, start_id)
        lake.landing.deliver_trips(trips_df, supersede=False)
        with shuffles_few_trips(spark):
            run_streams(
                lake,
                ["borough-demand"],
                StreamSettings(layout=trips_df.drop("year", "month").schema),
            )
    assert (
        values(lake.live_borough_demand.read(), "trip_count")
        == [2 * NUM_TRIPS - 20] * 4
    )


def test_upsert_limits_shuffle(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path / "table"))
    table.overwrite(make_padded_trips(spark).selectExpr("*", "1 AS edition"))
    batch_df = make_padded_trips(spark, NUM_TRIPS - 20).selectExpr("*", "2 AS edition")
    with shuffles_few_trips(spark):
        upsert(
            table,
            batch_df.union(batch_df.where(f"vendorid = {NUM_TRIPS}")),
            ["vendorid"],
        )
    assert_same_rows(
        table.read().groupBy("edition").count(), [(1, NUM_TRIPS - 20), (2, NUM_TRIPS)]
    )


def test_stream_routing_limits_shuffle(spark, lake):
    trips_df = make_overlapping_batches(spark)
    lake.landing.deliver_trips(
        trips_df.union(
            trips_df.where("vendorid < 5").replace(10.0, -1.0, "fare_amount")
        )
    )
    with shuffles_few_trips(spark):
        run_streams(
            lake,
            ["silver", "quarantine"],
            StreamSettings(layout=trips_df.drop("year", "month").schema),
        )
    assert (lake.silver.read().count(), lake.quarantine.read().count()) == (
        2 * NUM_TRIPS - 20,
        5,
    )


def test_rule_failures_report_limits_shuffle(spark, zones):
    trips_df = make_overlapping_batches(spark).replace(10.0, -1.0, "fare_amount")
    with shuffles_few_trips(spark):
        assert values(rule_failures(trips_df, zones), "failed_rows") == [0] * 6 + [
            2 * NUM_TRIPS - 20
        ]
