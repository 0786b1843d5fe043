"""Test the per-layer jobs: bronze, silver, the fact table, the daily mart and the catalog."""

import re
from datetime import date
from os.path import relpath
from uuid import uuid4

import pytest

from farehouse.operators.cleaning import quarantine_rows, silver_rows
from farehouse.operators.modeling import build_fact_from_raw
from farehouse.operators.rules import TRIP_RULES, Rule
from farehouse.plans import catalog, gold
from farehouse.plans.bronze import land_month
from farehouse.plans.lakehouse import Lakehouse
from farehouse.plans.reprocess import apply_rules
from farehouse.plans.silver import Cleaned, clean_month
from farehouse.sources import schemas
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


def read_fares(table):
    return values(table.read(), "fare_amount")


@pytest.fixture
def put_silver(spark, lake, zones):
    return lambda trips: lake.silver.put_months(
        silver_rows(create_trips_df(spark, trips), zones)
    )


def test_ingestion_is_idempotent_and_empty_file_clears_partition(lake):
    write_raw_file(lake.landing, JANUARY, make_trips_with_fares(JANUARY, 1, 1, -2))
    assert [land_month(lake), land_month(lake)] == [3, 3]
    assert read_fares(lake.bronze) == [-2, 1, 1]
    write_raw_file(lake.landing, JANUARY, [])
    assert land_month(lake) == 0
    assert read_fares(lake.bronze) == []


def test_cleaning_rerun_moves_rows_between_silver_and_quarantine_only_in_target_month(
    spark, lake
):
    lake.bronze.put_months(
        create_trips_df(
            spark,
            make_trips_with_fares(JANUARY, 1, 1, 50, -2, -2)
            + make_trips_with_fares(FEBRUARY, 60, -3),
        )
    )
    assert clean_month(lake) == Cleaned(valid=2, quarantined=1, repeats=2)
    clean_month(lake, *FEBRUARY)

    clean_month(lake, rules=[Rule("fare_too_high", "fare_amount < 40")])
    assert (read_fares(lake.silver), read_fares(lake.quarantine)) == (
        [-2, 1, 60],
        [-3, 50],
    )
    clean_month(lake, rules=[])
    assert (read_fares(lake.silver), read_fares(lake.quarantine)) == (
        [-2, 1, 50, 60],
        [-3],
    )


def test_cleaning_month_missing_from_bronze_returns_zero_counts(lake):
    assert clean_month(lake, *AUGUST) == Cleaned(0, 0, 0)


@pytest.mark.parametrize("partitions", [["year", "month"], []])
def test_legacy_table_migration_preserves_other_months(spark, lake, zones, partitions):
    legacy_df = create_trips_df(
        spark, make_trips_with_fares(AUGUST, 1, -2) + make_trips_with_fares(JANUARY, 3)
    )
    silver_rows(legacy_df, zones).drop("trip_key").write.partitionBy(
        *partitions
    ).parquet(lake.silver.path)
    quarantine_rows(legacy_df, zones).drop("failure_reasons").write.partitionBy(
        *partitions
    ).parquet(lake.quarantine.path)
    lake.bronze.put_months(create_trips_df(spark, make_trips_with_fares(JANUARY, 4)))

    clean_month(lake)

    current_df = create_trips_df(
        spark, make_trips_with_fares(AUGUST, 1, -2) + make_trips_with_fares(JANUARY, 4)
    )
    assert_same_rows(
        lake.silver.read().select(schemas.VALID_TRIP.names),
        silver_rows(current_df, zones),
    )
    assert values(lake.quarantine.read(), "failure_reasons") == [[TRIP_RULES[1].reason]]
    assert lake.silver.months() == [AUGUST, JANUARY]


def test_load_fact_supports_incremental_single_month_and_full_refresh(lake, put_silver):
    put_silver(make_trips_with_fares(JANUARY, 1) + make_trips_with_fares(FEBRUARY, 2))
    assert gold.load_fact(lake, *JANUARY) == 2

    put_silver(
        make_trips_with_fares(AUGUST, 3)
        + make_trips_with_fares(JANUARY, 4)
        + make_trips_with_fares(FEBRUARY, 5)
    )
    loaded_files = list_data_files(lake.fact.path)
    assert [gold.load_fact(lake), gold.load_fact(lake)] == [1, 0]
    assert read_fares(lake.fact) == [1, 2, 3] and loaded_files < list_data_files(
        lake.fact.path
    )

    gold.load_fact(lake, *JANUARY)
    assert read_fares(lake.fact) == [2, 3, 4]

    lake.silver.empty_month(AUGUST)
    gold.load_fact(lake, full_refresh=True)
    assert read_fares(lake.fact) == [4, 5]


def test_mart_refresh_reflects_changed_new_and_deleted_months(spark, lake, zones):
    lake.fact.put_months(
        build_fact_from_raw(
            create_trips_df(spark, [make_trip(AUGUST), make_trip(JANUARY, day=5)]),
            zones,
        )
    )
    gold.build_daily_mart(lake)
    lake.fact.put_months(
        build_fact_from_raw(
            create_trips_df(
                spark, [make_trip(JANUARY, day=6), make_trip(FEBRUARY, day=7)]
            ),
            zones,
        )
    )
    lake.fact.empty_month(AUGUST)

    gold.refresh_daily_mart(lake, [JANUARY])

    assert values(lake.daily_mart.read(), "pickup_date") == [
        date(2026, 1, 6),
        date(2026, 2, 7),
    ]


def test_register_tables_resolves_relative_lake_root(spark, tmp_path):
    lake = Lakehouse(spark, relpath(tmp_path / "a lake"))
    schema = f"lake_{uuid4().hex}"
    lake.bronze.put_months(create_trips_df(spark, [make_trip()]))
    catalog.register_tables(lake, schema)
    assert spark.table(f"{schema}.bronze_trips").count() == 1


def test_catalog_refresh_reflects_new_months_new_columns_and_deletions(spark, lake):
    schema = f"lake_{uuid4().hex}"

    def load_month(month, trips, **new_columns):
        write_raw_file(lake.landing, month, trips, **new_columns)
        land_month(lake, *month)
        clean_month(lake, *month)

    load_month(JANUARY, make_trips_with_fares(JANUARY, 1))
    catalog.register_tables(lake, schema)
    assert values(spark.table(f"{schema}.staging_trips"), "fare_amount") == [1]
    assert spark.table(f"{schema}.run_log").schema == schemas.RUN_LOG

    load_month(FEBRUARY, make_trips_with_fares(FEBRUARY, 2), dispatch_note=["late"])
    lake.silver.empty_month(JANUARY)
    catalog.refresh_tables(lake, schema)
    assert_same_rows(
        spark.table(f"{schema}.staging_trips").select("fare_amount", "dispatch_note"),
        [(2.0, "late")],
    )


def test_reprocess_counts_reconcile_for_rule_on_column_truncated_in_silver(lake):
    write_raw_file(
        lake.landing,
        JANUARY,
        [make_trip(passenger_count=passengers) for passengers in (1.0, 1.5, 2.5)]
        + make_trips_with_fares(JANUARY, -1),
    )
    land_month(lake)
    clean_month(lake)
    integer_passenger_rules = [
        Rule("fractional_riders", "passenger_count = floor(passenger_count)")
    ]

    assert_same_rows(
        apply_rules(lake, integer_passenger_rules), [(*JANUARY, 3, 2, 1, 2, 2)]
    )
    assert_same_rows(
        apply_rules(lake, integer_passenger_rules), [(*JANUARY, 2, 0, 0, 2, 2)]
    )


def test_daily_metrics_prints_first_31_days_in_order_and_returns_total_count(
    lake, put_silver, capsys
):
    put_silver(
        [
            make_trip(month, day)
            for month in (FEBRUARY, JANUARY)
            for day in range(20, 0, -1)
        ]
    )

    assert gold.build_silver_daily_metrics(lake) == 40
    days = [
        f"{month}-{day:02d}" for month in (JANUARY, FEBRUARY) for day in range(1, 21)
    ]
    assert re.findall(r"\d{4}-\d\d-\d\d", capsys.readouterr().out) == days[:31]


@pytest.mark.parametrize(
    ("key", "cause"),
    [
        ("four", "MALFORMED_RECORD"),
        ("4.5", "MALFORMED_RECORD"),
        ("", "has no locationid"),
    ],
)
def test_failed_rebuild_preserves_existing_dimension(lake, key, cause):
    gold.build_dim_location(lake)
    with open(lake.landing.lookup_path("zone_lookup"), "a") as file:
        file.write(f"{key},Corvane,Deliberately broken,Inner\n")

    with pytest.raises(Exception, match=cause):
        gold.build_dim_location(lake)
    assert values(lake.dim_location.read(), "location_id") == [1, 2, 3, 264]
