"""Load the silver and quarantine tables. Each distinct source row is written to exactly one of them."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation

from farehouse.functions.columns import aliased_exprs
from farehouse.months import DEFAULT_MONTH, DEFAULT_YEAR, Month
from farehouse.operators import cleaning
from farehouse.operators.dedupe import COPY_COUNT_COLUMN
from farehouse.operators.rules import TRIP_RULES, Rule
from farehouse.plans.lakehouse import Lakehouse
from farehouse.session import run_concurrently
from farehouse.sources.landing import normalize_schema
from farehouse.sources.tables import MonthlyTable

log = logging.getLogger(__name__)


class WriteCounts(NamedTuple):
    """Counts of distinct rows written to a table and exact duplicates dropped."""

    rows: int
    repeats: int


class Cleaned(NamedTuple):
    """Counts of valid, quarantined and duplicate rows in a batch."""

    valid: int
    quarantined: int
    repeats: int


def read_zone_lookup(lake: Lakehouse) -> DataFrame:
    """Read the latest zone lookup from the landing area, preserving text values, including empty strings."""
    return lake.landing.read_lookup("zone_lookup", keep_empty_text=True)


def clean_month(
    lake: Lakehouse,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    rules: Sequence[Rule] = TRIP_RULES,
) -> Cleaned:
    """Clean one month of bronze data and write it to silver and quarantine."""
    return clean_months(lake, [Month(year, month)], rules)


def clean_months(
    lake: Lakehouse, months: Collection[Month], rules: Sequence[Rule] = TRIP_RULES
) -> Cleaned:
    """Clean several months in one pass, reading only those months from bronze. See `clean_month`."""
    zones = read_zone_lookup(lake)
    migrate_legacy_tables(lake, zones, rules)
    return merge_delivery(lake, lake.bronze.read(months), months, zones, rules)


def merge_delivery(
    lake: Lakehouse,
    trips: DataFrame,
    months: Collection[Month],
    zones: DataFrame,
    rules: Sequence[Rule] = TRIP_RULES,
) -> Cleaned:
    """Synchronize silver and quarantine with a full snapshot of the given months."""
    write_jobs = (
        partial(write, lake, trips, months, zones, rules)
        for write in (merge_silver, replace_quarantine)
    )
    silver_counts, quarantine_counts = run_concurrently(lake.spark, *write_jobs)
    counts = Cleaned(
        silver_counts.rows,
        quarantine_counts.rows,
        silver_counts.repeats + quarantine_counts.repeats,
    )
    log.info(
        "Cleaned %s: %d valid, %d quarantined, %d repeats removed.",
        ", ".join(map(str, months)),
        *counts,
    )
    return counts


def merge_silver(
    lake: Lakehouse,
    trips: DataFrame,
    months: Collection[Month],
    zones: DataFrame,
    rules: Sequence[Rule] = TRIP_RULES,
) -> WriteCounts:
    """Merge valid trips from a full snapshot of `months` into silver by trip key, creating the table if needed.

    Matched keys are updated, new keys are inserted, and keys that are missing from the snapshot or no longer
    valid are deleted. The result is exactly the snapshot's valid trips, so the merge is implemented as a
    partition overwrite. This avoids reading or joining the existing rows and remains well defined when
    there are duplicate keys.
    """
    return _write_months(
        lake.silver, cleaning.silver_rows(trips, zones, rules, with_copies=True), months
    )


def replace_quarantine(
    lake: Lakehouse,
    trips: DataFrame,
    months: Collection[Month],
    zones: DataFrame,
    rules: Sequence[Rule] = TRIP_RULES,
) -> WriteCounts:
    """Overwrite `months` in quarantine with the invalid rows from a full snapshot, even if there are none."""
    return _write_months(
        lake.quarantine,
        cleaning.quarantine_rows(trips, zones, rules, with_copies=True),
        months,
    )


def _write_months(
    table: MonthlyTable, deduplicated_df: DataFrame, months: Collection[Month]
) -> WriteCounts:
    observation = Observation()
    output_df = deduplicated_df.observe(
        observation,
        *aliased_exprs(repeats=f"coalesce(sum({COPY_COUNT_COLUMN} - 1), 0)"),
    ).drop(COPY_COUNT_COLUMN)
    return WriteCounts(
        table.replace_months(output_df, months), observation.get["repeats"]
    )


def migrate_legacy_tables(
    lake: Lakehouse, zones: DataFrame, rules: Sequence[Rule] = TRIP_RULES
) -> None:
    """Rewrite silver if its schema lacks `trip_key`, and quarantine if its schema lacks `failure_reasons`.

    The new columns are backfilled from existing rows. No rows are dropped, so the migration preserves months
    that are not being cleaned or are no longer in bronze.
    """
    _migrate_table(
        lake.silver,
        "trip_key",
        lambda df: cleaning.to_silver(cleaning.valid_trips(df, zones, rules=())),
    )
    _migrate_table(
        lake.quarantine,
        "failure_reasons",
        lambda df: cleaning.to_quarantine(
            cleaning.with_failure_reasons(df, zones, rules)
        ),
    )


def _migrate_table(
    table: MonthlyTable,
    required_column: str,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    if table.has_column(required_column):
        return
    row_count = table.overwrite(transform(normalize_schema(table.read())))
    log.info("Migrated %d rows of %s to the present schema.", row_count, table.path)
