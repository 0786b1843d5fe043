"""Data quality checks: row count reconciliation between layers and dataset tests on the star schema."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.months import MONTH_COLUMNS, Month, in_months
from farehouse.operators import dataset_tests
from farehouse.operators.dataset_tests import (
    ExpressionIsTrue,
    NotNull,
    Relationship,
    Unique,
)
from farehouse.operators.dedupe import drop_repeats, drop_lineage_columns
from farehouse.operators.totals import select_monthly_measures, totals_by_month
from farehouse.plans.lakehouse import Lakehouse

STAR_TESTS = (
    Unique("dim_location", "location_id"),
    NotNull("dim_location", "location_id"),
    Unique("dim_date", "date_day"),
    NotNull("dim_date", "date_day"),
    Unique("fact_trips", "trip_id"),
    NotNull("fact_trips", "trip_id"),
    Relationship("fact_trips", "pickup_location_id", "dim_location", "location_id"),
    Relationship("fact_trips", "dropoff_location_id", "dim_location", "location_id"),
    Relationship(
        "fact_trips", "payment_type_id", "dim_payment_type", "payment_type_id"
    ),
    ExpressionIsTrue("fact_trips", "fare_amount", "fare_amount >= 0"),
)


class QualityFailure(Exception):
    """Raised when stored data fails a quality check. Retrying on the same data gives the same result."""


def select_layer_count_measures(
    lake: Lakehouse, months: Collection[Month] | None = None
) -> list[DataFrame]:
    """Return one DataFrame per layer with a `<layer>_rows` measure for counting its rows."""
    return [
        select_monthly_measures(table.read(months), **{f"{name}_rows": "1"})
        for name, table in lake.layers.items()
    ]


def count_layer_rows(lake: Lakehouse, months: Collection[Month]) -> DataFrame:
    """Return one row of `<layer>_rows` counts for each of `months`, without reading any data columns."""
    return totals_by_month(*select_layer_count_measures(lake, months), months=months)


def reconcile(lake: Lakehouse, months: Collection[Month] | None = None) -> DataFrame:
    """Reconcile row counts across layers for the given months, or all months by default.

    A month is `balanced` if each bronze row is an exact duplicate, a silver row or a quarantine row, and the
    fact and silver row counts match. Duplicates are recounted from bronze to detect out-of-sync layers.
    """
    distinct_measure_df = select_monthly_measures(
        drop_repeats(drop_lineage_columns(lake.bronze.read(months))), distinct_rows="1"
    )
    counts_df = totals_by_month(
        *select_layer_count_measures(lake, months),
        distinct_measure_df,
        months=months or (),
    )
    return counts_df.selectExpr(
        "year AS source_year",
        "month AS source_month",
        "bronze_rows",
        "bronze_rows - distinct_rows AS duplicate_rows",
        "silver_rows",
        "quarantine_rows",
        "fact_rows",
        "distinct_rows - silver_rows - quarantine_rows AS unexplained_rows",
    ).selectExpr("*", "unexplained_rows = 0 AND fact_rows = silver_rows AS balanced")


def require_reconciled(lake: Lakehouse, year: int, month: int) -> None:
    """Raise `QualityFailure` with the row counts unless the month reconciles from bronze to the fact table."""
    counts = reconcile(lake, [Month(year, month)]).first()
    if not counts.balanced:
        raise QualityFailure(
            f"The layers of {Month(year, month)} do not reconcile: {counts.asDict()}."
        )


def require_cleaned(lake: Lakehouse, month: Month, repeats: int) -> None:
    """Raise `QualityFailure` unless the silver, quarantine and duplicate counts add up to the bronze count.

    This check is used during a run. `repeats` is the duplicate count from the cleaning step, reused
    to avoid a second shuffle.
    """
    counts = count_layer_rows(lake, [month]).first()
    if counts.bronze_rows != counts.silver_rows + counts.quarantine_rows + repeats:
        raise QualityFailure(
            f"The layers of {month} do not reconcile: {counts.asDict()} with {repeats} repeats."
        )


def require_loaded(lake: Lakehouse, month: Month) -> None:
    """Raise `QualityFailure` unless the month's fact and silver row counts match."""
    counts = count_layer_rows(lake, [month]).first()
    if counts.fact_rows != counts.silver_rows:
        raise QualityFailure(
            f"The fact does not match silver in {month}: {counts.asDict()}."
        )


def run_star_tests(
    lake: Lakehouse, months: Collection[Month] | None = None
) -> DataFrame:
    """Run all dataset tests on the stored star schema, optionally limiting the fact table to `months`.

    A trip ID determines its month, so testing months separately cannot miss a duplicate ID.
    """
    return dataset_tests.run_tests(
        {"fact_trips": lake.fact.read(months), **_read_dimensions(lake)}, STAR_TESTS
    )


def run_incremental_star_tests(
    lake: Lakehouse, months: Collection[Month] | None = None
) -> DataFrame:
    """Compute `run_star_tests` results from stored monthly summaries, reading only changed fact partitions."""
    return dataset_tests.run_tests(
        _read_dimensions(lake),
        STAR_TESTS,
        {"fact_trips": _refresh_test_summaries(lake, months)},
    )


def get_star_test_failures(
    lake: Lakehouse, months: Collection[Month] | None = None
) -> DataFrame:
    """Return the IDs and codes that fail the dataset tests."""
    return dataset_tests.failing_values(
        {"fact_trips": lake.fact.read(months), **_read_dimensions(lake)}, STAR_TESTS
    )


def require_star_tests_pass(
    lake: Lakehouse, months: Collection[Month] | None = None
) -> None:
    """Run all dataset tests and, if any fail, raise `QualityFailure` listing the failures."""
    failed_tests = sorted(
        f"{result.test_name} on {result.model_name}.{result.column_name} ({result.failures} failures)"
        for result in run_incremental_star_tests(lake, months)
        .where("NOT passed")
        .collect()
    )
    if failed_tests:
        raise QualityFailure(f"Dataset tests failed: {'; '.join(failed_tests)}.")


def _read_dimensions(lake: Lakehouse) -> dict[str, DataFrame]:
    return {name: table.read() for name, table in lake.dimensions.items()}


def _refresh_test_summaries(
    lake: Lakehouse, months: Collection[Month] | None
) -> DataFrame:
    """Return test summaries for the existing fact partitions in `months`, recomputing those whose files changed."""
    versions = {
        month: lake.fact.version(month)
        for month in lake.fact.months()
        if months is None or month in months
    }
    stored_versions_df = (
        lake.test_summaries.read(versions).select("fact_version").distinct()
    )
    summarized_versions = {row.fact_version for row in stored_versions_df.collect()}
    if stale_months := [
        month
        for month, version in versions.items()
        if version not in summarized_versions
    ]:
        fact_tests = [test for test in STAR_TESTS if test.model == "fact_trips"]
        summaries_df = dataset_tests.summarize(
            lake.fact.read(stale_months), fact_tests, MONTH_COLUMNS
        )
        version = F.coalesce(
            *(F.when(in_months([month]), versions[month]) for month in stale_months)
        )
        lake.test_summaries.replace_months(
            summaries_df.withColumn("fact_version", version), stale_months
        )
    return lake.test_summaries.read(versions)
