"""Test the CLI commands end to end."""

from datetime import datetime
from uuid import uuid4

import pytest

from farehouse.cli import main
from farehouse.plans.lakehouse import Lakehouse
from farehouse.sources import schemas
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


def run_cli(lake, command):
    return main(["--lake", lake.root, *command.split()], lake.spark)


def test_pipeline_runs_from_extract_to_report(spark, small_extract, tmp_path, capsys):
    lake = Lakehouse(spark, str(tmp_path))
    assert run_cli(lake, f"deliver {small_extract}") == 0
    assert run_cli(lake, "run --run-date 2026-05-01 --scope month") == 0
    assert run_cli(lake, "report trip_count --by year_month_label") == 0
    assert f"|January 2026    |{lake.fact.read().count()}" in capsys.readouterr().out


def test_processes_month_with_individual_commands(spark, lake, tmp_path):
    write_raw_file(
        lake.landing,
        JANUARY,
        [*make_trips_with_fares(JANUARY, 1, 3, -2), make_trip(JANUARY, day=10)],
    )
    schema = f"lake_{uuid4().hex}"
    for command in (
        "land",
        "clean",
        "build",
        "reconcile --year 2026 --month 1",
        "test",
        "segment",
        "summarize",
    ):
        assert run_cli(lake, command) == 0

    assert run_cli(lake, f"register {schema}") == 0
    assert values(spark.table(f"{schema}.trip_clusters"), "cluster") == [0, 1, 2]

    filters = "day=1..9 borough=Corvane,Eastmarrow is_weekend=false"
    assert (
        run_cli(
            lake,
            f"report total_fare --where {filters} --role dropoff --output {tmp_path}/report",
        )
        == 0
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/report"), [(4.0,)])

    assert run_cli(lake, "delete --year 2026 --month 1") == 0
    assert lake.fact.read().isEmpty()


def test_exits_nonzero_on_failed_quality_check_or_missing_month(
    spark, lake, tmp_path, caplog
):
    write_raw_file(lake.landing, AUGUST, [make_trip(AUGUST, payment_type=9)])
    requests = [
        ("a", datetime(2026, 9, 1), *FEBRUARY),
        ("b", datetime(2026, 9, 2), *AUGUST),
    ]
    create_literal_df(spark, requests, schemas.RUN_REQUESTS).write.parquet(
        f"{tmp_path}/requests"
    )

    assert run_cli(lake, f"backfill {tmp_path}/requests") == 1
    assert run_cli(lake, "test") == 1
    assert (
        "No raw files for 2026-02" in caplog.text and "payment_type_id" in caplog.text
    )
    assert values(lake.daily_mart.read(), "trip_count") == [1]


def test_reprocess_adds_quarantined_trips_to_reports_after_zone_is_added(
    spark, lake, tmp_path
):
    lake.bronze.put_months(
        create_trips_df(
            spark, [make_trip(JANUARY, pulocationid=7), make_trip(FEBRUARY)]
        )
    )
    assert run_cli(lake, "clean") == 0
    with open(lake.landing.lookup_path("zone_lookup"), "a") as file:
        file.write("7,Newtown,Pier,Outer\r\n")

    assert run_cli(lake, "--borough-order Corvane,Newtown reprocess") == 0

    assert (
        run_cli(
            lake,
            f"show trips_by_pickup_borough --year 2026 --month 1 --output {tmp_path}/chart",
        )
        == 0
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/chart"), [("Newtown", 2, 1)])


def test_streams_process_available_data_and_stop(lake):
    write_raw_file(lake.landing, JANUARY, make_trips_with_fares(JANUARY, 1, -2))
    assert run_cli(lake, "stream bronze quarantine") == 0
    assert (lake.bronze.read().count(), lake.quarantine.read().count()) == (2, 1)


def test_delete_requires_explicit_month(lake):
    with pytest.raises(SystemExit):
        run_cli(lake, "delete")
