"""Test the landing zone, temporary storage and the broadcast size check for lookup tables."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from farehouse.operators.lookups import broadcast_if_small
from farehouse.session import run_concurrently
from farehouse.sources import schemas
from farehouse.sources.landing import LandingZone, MissingDelivery
from farehouse.sources.literals import create_literal_df
from farehouse.sources.scratch import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    get_checkpoint_dir,
    temporary_folder,
)
from tests.builders import (
    FEBRUARY,
    JANUARY,
    ZONES,
    write_raw_file,
    create_trips_df,
    make_trip,
)
from tests.compare import assert_same_rows, values


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, str(tmp_path))


def test_read_month_reads_partition_parquet_files_regardless_of_pickup_date(landing):
    write_raw_file(landing, JANUARY, [make_trip(FEBRUARY)])
    write_raw_file(landing, FEBRUARY, [make_trip(FEBRUARY)])
    Path(landing.month_path(JANUARY), "manifest.txt").write_text("not Parquet")
    (row,) = landing.read_month(JANUARY).collect()
    assert (row.year, row.month) == JANUARY
    assert (
        row.source_file.endswith("/year=2026/month=01/trips.parquet")
        and row.ingestion_timestamp
    )


def test_read_month_distinguishes_empty_file_from_missing_files(landing):
    write_raw_file(landing, JANUARY, [])
    assert landing.read_month(JANUARY).isEmpty()
    with pytest.raises(MissingDelivery):
        landing.read_month(FEBRUARY)


def test_read_month_normalizes_column_case_and_types(landing):
    month_dir = Path(landing.month_path(JANUARY))
    month_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({"VendorID": pa.array([2], pa.int32()), "RatecodeID": [1]}),
        month_dir / "trips.parquet",
    )
    assert landing.read_month(JANUARY).dtypes[:2] == [
        ("vendorid", "bigint"),
        ("ratecodeid", "double"),
    ]


def test_deliver_trips_overwrites_only_delivered_months(spark, landing):
    landing.deliver_trips(
        create_trips_df(
            spark,
            [make_trip(JANUARY, fare_amount=1.0), make_trip(FEBRUARY, fare_amount=2.0)],
        )
    )
    landing.deliver_trips(create_trips_df(spark, [make_trip(JANUARY, fare_amount=3.0)]))
    assert landing.months() == [JANUARY, FEBRUARY]
    assert values(landing.read_all(), "fare_amount") == [2.0, 3.0]


def test_lookup_csv_round_trips_special_characters_and_empty_strings(spark, landing):
    zones = [*ZONES, (5, "", "Côte\n雨", "back\\slash"), (6, " ", "null", '""')]
    landing.deliver_lookup(
        "zone_lookup", create_literal_df(spark, zones, schemas.ZONE_LOOKUP)
    )
    assert_same_rows(landing.read_lookup("zone_lookup", keep_empty_text=True), zones)
    assert (
        landing.read_lookup("zone_lookup").where("locationid = 5").first().borough
        is None
    )


def test_read_lookup_fails_on_malformed_record(lake):
    with open(lake.landing.lookup_path("payment_types"), "a") as file:
        file.write("three,Voucher\r\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        lake.landing.read_lookup("payment_types").collect()


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert values(materialized_df, "id") == [0, 1, 2]
    assert materialized_df.inputFiles() and all(
        spark.conf.get(CHECKPOINT_DIR_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def test_temporary_folder_deletes_only_its_own_directory(spark):
    with temporary_folder(spark, "outer") as outer:
        with temporary_folder(spark, "inner") as inner:
            assert Path(inner).is_dir()
        assert Path(outer).is_dir() and not Path(inner).exists()


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(cluster_session)


def test_lookup_is_broadcast_only_when_known_to_be_small(spark, monkeypatch):
    computed_df = spark.range(100)
    materialized_df = materialize(computed_df, "lookup")
    assert broadcast_if_small(materialized_df) is not materialized_df
    assert broadcast_if_small(computed_df) is computed_df
    monkeypatch.setattr("farehouse.operators.lookups.BROADCAST_LIMIT_BYTES", 100)
    assert broadcast_if_small(materialized_df) is materialized_df


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_read_lookup_resolves_columns_by_header(lake):
    with open(lake.landing.lookup_path("zone_lookup"), "w") as file:
        file.write(
            "Zone_Name,remark,LocationID,service_zone,Borough\nOld Quay,new,1,Inner,Corvane\n"
        )
    zones_df = lake.landing.read_lookup("zone_lookup")
    assert zones_df.schema == schemas.ZONE_LOOKUP
    assert_same_rows(zones_df, [(1, "Corvane", "Old Quay", "Inner")])


def test_read_lookup_fails_on_missing_required_column(lake):
    with open(lake.landing.lookup_path("zone_lookup"), "w") as file:
        file.write(
            "locationid,district,zone_name,service_zone\n1,Corvane,Old Quay,Inner\n"
        )
    with pytest.raises(ValueError, match=r"lacks \['borough'\]"):
        lake.landing.read_lookup("zone_lookup")
