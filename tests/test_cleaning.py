"""Test deduplication, validation, and the silver and quarantine transformations."""

from datetime import datetime
from math import nan

from pyspark.sql import functions as F

from farehouse.operators.cleaning import (
    quarantine_rows,
    silver_rows,
    with_failure_reasons,
)
from farehouse.operators.dedupe import (
    COPY_COUNT_COLUMN,
    count_copies,
    deduplicate_by_key,
)
from farehouse.operators.rules import TRIP_RULES, Rule
from farehouse.sources import schemas
from tests.builders import FEBRUARY, JANUARY, create_trips_df, make_trip
from tests.compare import to_tuples, values
from tests.oddities import EDGE_CASE_TRIPS

VALIDATION_CASES = [
    (make_trip(), []),
    (make_trip(fare_amount=0.0, pulocationid=264), []),
    (make_trip(trip_distance=nan), []),
    (make_trip(minutes=1e-7), []),
    (make_trip(trip_distance=0.0), ["trip_distance_not_positive"]),
    (make_trip(fare_amount=None), ["fare_amount_negative"]),
    (make_trip(minutes=0), ["pickup_not_before_dropoff"]),
    (make_trip(pulocationid=4), ["invalid_pickup_location_id"]),
    (make_trip(dolocationid=None), ["invalid_dropoff_location_id"]),
    (make_trip(pickup=datetime(2025, 1, 5)), ["pickup_month_mismatch"]),
    (
        make_trip(pickup=datetime(2028, 1, 5)),
        ["pickup_year_implausible", "pickup_month_mismatch"],
    ),
    (
        make_trip(**dict.fromkeys(schemas.RAW_TRIP.names)),
        [rule.reason for rule in TRIP_RULES],
    ),
]


def test_lists_all_failure_reasons_in_rule_order(spark, zones):
    cases_df = create_trips_df(
        spark,
        [{**row, "vendorid": index} for index, (row, _) in enumerate(VALIDATION_CASES)],
    )
    results = sorted(
        with_failure_reasons(cases_df, zones)
        .select("vendorid", "failure_reasons")
        .collect()
    )
    assert [reasons for _, reasons in results] == [
        reasons for _, reasons in VALIDATION_CASES
    ]


def test_every_input_row_is_counted_exactly_once(spark, zones):
    rows = EDGE_CASE_TRIPS["raw_trips"]
    output_dfs = (
        transform(create_trips_df(spark, rows), zones, with_copies=True)
        for transform in (silver_rows, quarantine_rows)
    )
    copy_counts = [
        count for df in output_dfs for count in values(df, COPY_COUNT_COLUMN)
    ]
    assert sum(copy_counts) == len(rows)
    assert len(copy_counts) == len({tuple(row.values()) for row in rows})


def test_silver_derives_measures_and_copies_zone_names_verbatim(spark, zones):
    silver_df = silver_rows(
        create_trips_df(
            spark, [make_trip(minutes=7.5, trip_distance=4.0, pulocationid=3)]
        ),
        zones,
    )
    assert silver_df.schema.toNullable() == schemas.VALID_TRIP
    derived_df = silver_df.select(
        *schemas.TRIP_MEASURES.names, *schemas.ZONE_NAMES.names
    )
    assert to_tuples(derived_df) == [
        (7.5, 7, 2.5, None, "Saltmarsh", "Eastmarrow", ' The "Mill", North ')
    ]


def test_deduplicates_before_truncating_passenger_count(spark, zones):
    rows = [
        make_trip(passenger_count=passengers) for passengers in (1.0, 1.0, 1.5, 3e9)
    ]
    assert values(
        silver_rows(create_trips_df(spark, rows), zones), "passenger_count"
    ) == [None, 1, 1]


def test_custom_rules_replace_default_rules(spark, zones):
    trips_df = create_trips_df(
        spark,
        [make_trip(tip_amount=50.0), make_trip(tip_amount=1.0, trip_distance=0.0)],
    )
    rules = [Rule("tip_exceeds_fare", "tip_amount <= fare_amount")]
    assert values(silver_rows(trips_df, zones, rules), "fare_per_mile") == [None]
    assert values(quarantine_rows(trips_df, zones, rules), "failure_reasons") == [
        ["tip_exceeds_fare"]
    ]


def test_deduplicates_within_source_month_and_keeps_earliest_lineage(spark):
    def create_bronze_df(rows, ingestion_seconds, source_file):
        lineage = {
            "ingestion_timestamp": F.timestamp_seconds(F.lit(ingestion_seconds)),
            "source_file": F.lit(source_file),
        }
        return create_trips_df(spark, rows).withColumns(lineage)

    trip = make_trip(JANUARY)
    wrong_month_trip = {**make_trip(JANUARY), **FEBRUARY._asdict()}
    counts_df = count_copies(
        create_bronze_df([trip, wrong_month_trip], 2, "a").union(
            create_bronze_df([trip, trip], 1, "b")
        )
    )
    assert sorted(
        to_tuples(counts_df.select("month", "source_file", COPY_COUNT_COLUMN))
    ) == [(1, "b", 3), (2, "a", 1)]


def test_deduplicate_by_key_orders_by_precedence_then_columns_with_nulls_first(spark):
    versions = [
        make_trip(extra=1.0, vendorid=None),
        make_trip(extra=0.0, vendorid=2),
        make_trip(extra=0.0, vendorid=1),
    ]
    trips_df = create_trips_df(spark, versions)
    assert values(deduplicate_by_key(trips_df, ["pulocationid"]), "vendorid") == [None]
    assert values(
        deduplicate_by_key(trips_df, ["pulocationid"], precedence=["extra"]), "vendorid"
    ) == [1]
