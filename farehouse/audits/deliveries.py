"""Audits of source deliveries. Inputs are raw or bronze rows, including duplicates and invalid rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, TimestampNTZType

from farehouse.functions.clock import source_year_month
from farehouse.functions.columns import aliased_exprs, quoted
from farehouse.functions.keys import NATURAL_KEY, fingerprint, trip_id
from farehouse.months import MONTH_COLUMNS
from farehouse.operators import cleaning
from farehouse.operators.dedupe import (
    COPY_COUNT_COLUMN,
    business_columns,
    count_copies,
    drop_lineage_columns,
)
from farehouse.operators.lookups import broadcast_if_small
from farehouse.operators.rules import TRIP_RULES, fails_any
from farehouse.sources.scratch import materialize


def delivery_summary(trips: DataFrame) -> DataFrame:
    """Summarize each month's total and distinct rows, billed amount, and pickup time range (outliers included)."""
    distinct_rows = count_copies(drop_lineage_columns(trips)).withColumnRenamed(
        COPY_COUNT_COLUMN, "copies"
    )
    return distinct_rows.groupBy(*MONTH_COLUMNS).agg(
        *aliased_exprs(
            row_count="sum(copies)",
            distinct_rows="count(*)",
            amount_sum="coalesce(sum(total_amount * copies), 0)",
            first_pickup="min(tpep_pickup_datetime)",
            last_pickup="max(tpep_pickup_datetime)",
        )
    )


def column_profile(trips: DataFrame) -> DataFrame:
    """Compute the row count, null count, exact distinct count, min and max per month and column.

    Columns of the same type are unpivoted together and pre-aggregated by value before the shuffle. Each column
    is read once, no casts are needed to unpivot, and each month's values are distributed across the cluster.
    """
    columns_by_type = defaultdict(list)
    for field in drop_lineage_columns(trips).drop(*MONTH_COLUMNS).schema:
        columns_by_type[field.dataType].append(field.name)
    return reduce(
        DataFrame.union,
        (
            _profile_columns_of_type(trips, names, dtype)
            for dtype, names in columns_by_type.items()
        ),
    )


def _profile_columns_of_type(
    trips: DataFrame, column_names: Sequence[str], dtype: DataType
) -> DataFrame:
    numeric_sql = "value" if isinstance(dtype, NumericType) else "NULL"
    timestamp_sql = "value" if isinstance(dtype, TimestampNTZType) else "NULL"
    unpivoted = trips.unpivot(
        list(MONTH_COLUMNS),
        [quoted(name) for name in column_names],
        "column_name",
        "value",
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).agg(
        *aliased_exprs(rows="count(*)")
    )
    return value_counts.groupBy(*MONTH_COLUMNS, "column_name").agg(
        *aliased_exprs(
            row_count="sum(rows)",
            null_count="sum(if(value IS NULL, rows, 0))",
            distinct_count="count(value)",
            min_number=f"min(CAST({numeric_sql} AS DOUBLE))",
            max_number=f"max(CAST({numeric_sql} AS DOUBLE))",
            min_time=f"min(CAST({timestamp_sql} AS TIMESTAMP_NTZ))",
            max_time=f"max(CAST({timestamp_sql} AS TIMESTAMP_NTZ))",
        )
    )


def orphan_codes(
    trips: DataFrame, zones: DataFrame, payment_types: DataFrame
) -> DataFrame:
    """Find location and payment codes missing from their lookups, with row count, vendor count and month range."""
    lookups = {
        "pulocationid": zones.select("locationid"),
        "dolocationid": zones.select("locationid"),
        "payment_type": payment_types.select("payment_type_id"),
    }
    trips_with_month = trips.withColumn("year_month", source_year_month())
    orphans = (
        trips_with_month.selectExpr(
            f"'{column}' AS column_name", f"{column} AS code", "vendorid", "year_month"
        )
        .where("code IS NOT NULL")
        .join(broadcast_if_small(lookup.toDF("code")), "code", "left_anti")
        for column, lookup in lookups.items()
    )
    return (
        reduce(DataFrame.union, orphans)
        .groupBy("column_name", "code")
        .agg(
            *aliased_exprs(
                row_count="count(*)",
                vendor_count="count(DISTINCT vendorid)",
                first_year_month="min(year_month)",
                last_year_month="max(year_month)",
            )
        )
    )


def find_duplicate_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per trip ID that was delivered more than once.

    Exact duplicates are harmless. Multiple distinct valid versions fail the fact table's uniqueness test.
    """
    versions = _find_duplicate_candidates(trips).groupBy(
        *map(quoted, business_columns(trips))
    )
    versions = cleaning.with_zones(
        versions.agg(*aliased_exprs(copies="count(*)")), zones
    )
    validated = cleaning.normalize_types(
        versions.withColumn("is_valid", ~fails_any(TRIP_RULES))
    )
    return (
        validated.groupBy(trip_id().alias("trip_id"))
        .agg(
            *aliased_exprs(
                delivered_rows="sum(copies)",
                distinct_rows="count(*)",
                month_count="count(DISTINCT year, month)",
                valid_rows="count_if(is_valid)",
                breaks_uniqueness="count_if(is_valid) > 1",
            )
        )
        .where("delivered_rows > 1")
    )


def _find_duplicate_candidates(trips: DataFrame) -> DataFrame:
    """Return all rows with a duplicate natural key, plus occasional false positives from hash collisions.

    Duplicates are rare, so prefiltering on an 8-byte fingerprint keeps most rows out of the full-row shuffles.
    """
    hashed = trips.withColumn(
        "fingerprint", fingerprint(map(cleaning.normalized, NATURAL_KEY))
    )
    duplicate_hashes = materialize(
        hashed.groupBy("fingerprint").count().where("count > 1").drop("count"),
        "fingerprints",
    )
    # Drop the fingerprint so later steps don't reuse the join's partitioning, which would prevent skew splitting.
    return hashed.join(
        broadcast_if_small(duplicate_hashes), "fingerprint", "left_semi"
    ).drop("fingerprint")


def reissue_changes(
    original: DataFrame, reissued: DataFrame, zones: DataFrame
) -> DataFrame:
    """Summarize how merging a reissued delivery over the original would change silver, by month and change type.

    A natural key is unchanged if both deliveries contain the same set of valid rows for it. The deliveries are
    unioned, so one aggregation both deduplicates and matches identical rows, avoiding a join on the natural key.
    """
    combined = original.withColumn("is_reissued", F.lit(False)).unionByName(
        reissued.withColumn("is_reissued", F.lit(True)), allowMissingColumns=True
    )
    distinct_rows = combined.groupBy(
        *map(quoted, business_columns(combined.drop("is_reissued")))
    ).agg(
        *aliased_exprs(before="bool_or(NOT is_reissued)", after="bool_or(is_reissued)")
    )
    by_key = cleaning.normalize_types(
        cleaning.valid_trips(distinct_rows, zones)
    ).groupBy(*NATURAL_KEY, *MONTH_COLUMNS)
    changes = by_key.agg(
        *aliased_exprs(
            change_type="""
                CASE WHEN NOT bool_or(before) THEN 'insert'
                     WHEN NOT bool_or(after) THEN 'delete'
                     WHEN bool_and(before AND after) THEN 'unchanged'
                     ELSE 'update' END""",
            rows_before="count_if(before)",
            rows_after="count_if(after)",
        )
    )
    return changes.groupBy(*MONTH_COLUMNS, "change_type").agg(
        *aliased_exprs(
            identity_count="count(*)",
            rows_before="sum(rows_before)",
            rows_after="sum(rows_after)",
            revenue_before="coalesce(sum(total_amount * nullifzero(rows_before)), 0)",
            revenue_after="coalesce(sum(total_amount * nullifzero(rows_after)), 0)",
        )
    )
