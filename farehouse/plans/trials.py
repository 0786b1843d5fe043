"""Temporary lakehouses for trial runs, with a job's input layer populated from an extract."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import SparkSession

from farehouse.operators.cleaning import silver_rows
from farehouse.operators.modeling import build_fact_from_raw
from farehouse.plans.gold import build_dimensions
from farehouse.plans.lakehouse import Lakehouse
from farehouse.session import run_concurrently
from farehouse.sources.extract import Extract
from farehouse.sources.schemas import LOOKUPS


def create_lake_with_raw_files(extract: Extract, *lookups: str) -> Lakehouse:
    """Create a lakehouse with raw trips and the named lookups in the landing area."""
    return _create_scratch_lake(
        extract, lambda lake: lake.landing.deliver_trips(extract.trips()), *lookups
    )


def create_lake_with_bronze(extract: Extract) -> Lakehouse:
    """Create a lakehouse with raw trips in bronze and the zone lookup in the landing area."""
    return _create_scratch_lake(
        extract,
        lambda lake: lake.bronze.overwrite(extract.bronze_rows()),
        "zone_lookup",
    )


def create_lake_with_silver(extract: Extract, *lookups: str) -> Lakehouse:
    """Create a lakehouse with valid trips in silver and the named lookups in the landing area."""
    silver_df = silver_rows(extract.bronze_rows(), extract.zones())
    return _create_scratch_lake(
        extract, lambda lake: lake.silver.overwrite(silver_df), *lookups
    )


def create_lake_with_fact(extract: Extract, *lookups: str) -> Lakehouse:
    """Create a lakehouse with valid trips in the fact table and the named lookups in the landing area."""
    fact_df = build_fact_from_raw(extract.trips(), extract.zones())
    return _create_scratch_lake(
        extract, lambda lake: lake.fact.overwrite(fact_df), *lookups
    )


def create_lake_with_star_schema(extract: Extract) -> Lakehouse:
    """Create a lakehouse with the fact and dimension tables."""
    lake = create_lake_with_fact(extract, *LOOKUPS)
    build_dimensions(lake)
    return lake


@contextmanager
def trial_schema(spark: SparkSession) -> Iterator[str]:
    """Yield a unique schema name for a temporary lakehouse and drop the schema from the catalog on exit."""
    schema = f"farehouse_{uuid.uuid4().hex}"
    try:
        yield schema
    finally:
        spark.sql(f"DROP SCHEMA IF EXISTS {schema} CASCADE")


def _create_scratch_lake(
    extract: Extract, write_trips: Callable[[Lakehouse], object], *lookups: str
) -> Lakehouse:
    lake = Lakehouse.in_scratch(extract.spark)
    lookup_jobs = (
        partial(lake.landing.deliver_lookup, name, extract.table(name))
        for name in lookups
    )
    run_concurrently(extract.spark, partial(write_trips, lake), *lookup_jobs)
    return lake
