"""Validate and deduplicate bronze rows into silver and quarantine rows.

Validity depends only on business columns, so duplicates always get the same validation result. Each output
can therefore filter first and deduplicate afterwards: the two share no shuffle and need no cache.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.clock import minutes_between
from farehouse.functions.columns import reorder_columns
from farehouse.functions.keys import trip_key
from farehouse.operators.dedupe import (
    COPY_COUNT_COLUMN,
    count_copies,
    count_copies_in_parts,
    drop_repeats,
)
from farehouse.operators.lookups import broadcast_if_small
from farehouse.operators.rules import (
    TRIP_RULES,
    Rule,
    fails_any,
    failure_reasons,
    passes_all,
)
from farehouse.sources import schemas

LOCATION_COLUMNS = {"pickup": "pulocationid", "dropoff": "dolocationid"}

_LISTED_FLAGS = [f"{role}_is_listed" for role in LOCATION_COLUMNS]


def with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add `<role>_borough`, `<role>_zone` and `<role>_is_listed` for the pickup and dropoff locations.

    One join per role covers both validation and enrichment. Placeholder zones also count as listed.
    """
    lookup = broadcast_if_small(zones)
    trips = trips.drop(*schemas.ZONE_NAMES.names)
    for role, join_key in LOCATION_COLUMNS.items():
        role_lookup = lookup.selectExpr(
            f"locationid AS {join_key}",
            f"borough AS {role}_borough",
            f"zone_name AS {role}_zone",
            f"true AS {role}_is_listed",
        )
        trips = trips.join(role_lookup, join_key, "left")
    return trips


def valid_trips(
    trips: DataFrame, zones: DataFrame, rules: Sequence[Rule] = TRIP_RULES
) -> DataFrame:
    """Return the rows that pass every rule, with their zone names."""
    return with_zones(trips, zones).where(passes_all(rules)).drop(*_LISTED_FLAGS)


def invalid_trips(
    trips: DataFrame, zones: DataFrame, rules: Sequence[Rule] = TRIP_RULES
) -> DataFrame:
    """Return the rows that fail at least one rule, with their `failure_reasons`."""
    return _annotate_failures(with_zones(trips, zones).where(fails_any(rules)), rules)


def with_failure_reasons(
    trips: DataFrame, zones: DataFrame, rules: Sequence[Rule] = TRIP_RULES
) -> DataFrame:
    """Add `failure_reasons` to every row. It is empty for valid rows."""
    return _annotate_failures(with_zones(trips, zones), rules)


def _annotate_failures(enriched_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    annotated_df = enriched_df.withColumn("failure_reasons", failure_reasons(rules))
    return annotated_df.drop(*schemas.ZONE_NAMES.names, *_LISTED_FLAGS)


def normalized(name: str) -> str:
    """Return SQL casting a source column to its silver type. Counts and codes are truncated, or null on overflow."""
    return f"try_cast({name} AS INT)" if name in schemas.INTEGER_COLUMNS.names else name


def normalize_types(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {name: F.expr(normalized(name)) for name in schemas.INTEGER_COLUMNS.names}
    )


def to_silver(valid_df: DataFrame) -> DataFrame:
    """Cast valid trips to the silver types and add the trip key and derived measures."""
    silver_df = normalize_types(valid_df).withColumns(
        {
            "trip_key": trip_key(),
            "trip_duration_minutes": minutes_between(
                "tpep_pickup_datetime", "tpep_dropoff_datetime"
            ),
            "pickup_hour": F.hour("tpep_pickup_datetime"),
            "fare_per_mile": F.try_divide("fare_amount", "trip_distance"),
        }
    )
    return reorder_columns(silver_df, schemas.VALID_TRIP.names)


def to_quarantine(invalid_df: DataFrame) -> DataFrame:
    """Cast invalid trips to the silver types and add the trip key. No measures are derived from unreliable values."""
    return reorder_columns(
        normalize_types(invalid_df).withColumn("trip_key", trip_key()),
        schemas.FAILED_TRIP.names,
    )


def silver_rows(
    trips: DataFrame,
    zones: DataFrame,
    rules: Sequence[Rule] = TRIP_RULES,
    with_copies: bool = False,
) -> DataFrame:
    """Return deduplicated valid trips in the silver schema, optionally with `dedupe.COPY_COUNT_COLUMN`.

    Deduplication runs before type normalisation, so rows that differ only in a truncated fraction are both kept.
    """
    deduped = reduce(
        DataFrame.union,
        (
            to_silver(valid_trips(part, zones, rules))
            for part in count_copies_in_parts(trips)
        ),
    )
    return deduped if with_copies else deduped.drop(COPY_COUNT_COLUMN)


def quarantine_rows(
    trips: DataFrame,
    zones: DataFrame,
    rules: Sequence[Rule] = TRIP_RULES,
    with_copies: bool = False,
) -> DataFrame:
    """Return the deduplicated rows that `silver_rows` rejects, in the quarantine schema."""
    deduplicate = count_copies if with_copies else drop_repeats
    return to_quarantine(deduplicate(invalid_trips(trips, zones, rules), sift=False))
