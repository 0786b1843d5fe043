"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from farehouse.plans.lakehouse import Lakehouse
from farehouse.session import build_session
from farehouse.sources import schemas
from farehouse.sources.literals import create_literal_df
from tests import builders, oddities


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "2",
        # Use a time zone with DST so every test also verifies that wall-clock times are never shifted.
        "spark.sql.session.timeZone": "America/Denver",
    }
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def without_automatic_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate query plans for large tables. Explicit hints still apply."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _extract_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the extract {name}.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_extract() -> str:
    return _extract_path("sf0.001")


@pytest.fixture(scope="session")
def medium_extract() -> str:
    return _extract_path("sf0.01")


@pytest.fixture(scope="session")
def odd_extract(small_extract: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The small extract plus edge-case rows for every rule."""
    return builders.write_extract(
        tmp_path_factory.mktemp("odd"), small_extract, oddities.EDGE_CASE_TRIPS
    )


@pytest.fixture(scope="session")
def non_finite_extract(
    small_extract: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """The small extract plus rows containing NaN and infinite values."""
    return builders.write_extract(
        tmp_path_factory.mktemp("non-finite"), small_extract, oddities.NON_FINITE_TRIPS
    )


@pytest.fixture(scope="session")
def rejected_extract(
    small_extract: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """An extract with no valid trips."""
    folder = tmp_path_factory.mktemp("rejected")
    return builders.write_extract(
        folder, small_extract, oddities.REJECTED_TRIPS, keep_trips=False
    )


@pytest.fixture(scope="session")
def zones(spark: SparkSession) -> DataFrame:
    return create_literal_df(spark, builders.ZONES, schemas.ZONE_LOOKUP)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lakehouse:
    """A lake containing only the lookup files."""
    return builders.create_empty_lake(spark, tmp_path / "lake")
