"""Helpers for measuring a job's shuffle size, using synthetic trips padded to make shuffles detectable."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.sources.scratch import materialize
from tests.builders import create_trips_df, make_trip

NUM_TRIPS = 4000
NOTE_BYTES = 2048


def make_padded_trips(spark: SparkSession, first_vendor_id: int = 0) -> DataFrame:
    """Return materialized valid trips with sequential vendor IDs, each padded with a hard-to-compress `note`."""
    note = F.concat(
        *(
            F.sha2(F.concat("vendorid", F.lit(f"/{chunk_index}")), 512)
            for chunk_index in range(NOTE_BYTES // 128)
        )
    )
    vendors_df = spark.range(
        first_vendor_id, first_vendor_id + NUM_TRIPS, numPartitions=1
    ).toDF("vendorid")
    return materialize(
        vendors_df.crossJoin(
            create_trips_df(spark, [make_trip()]).drop("vendorid")
        ).withColumn("note", note),
        "trips",
    )


@contextmanager
def shuffles_few_trips(spark: SparkSession) -> Iterator[None]:
    """Assert that the block shuffles less than 10% of the padding bytes in one `make_padded_trips` dataset.

    Size thresholds are lowered inside the block so that all but tiny tables are treated as large.
    """
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("farehouse.operators.lookups.BROADCAST_LIMIT_BYTES", 400)
        patch.setattr("farehouse.plans.upsert.GATHER_LIMIT_BYTES", 400, raising=False)
        yield
    assert (
        sum(file.stat().st_size for file in list_shuffle_files() - existing_files)
        < NUM_TRIPS * NOTE_BYTES / 10
    )
