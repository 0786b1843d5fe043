"""Deduplicate rows by content or by key.

Both use aggregations rather than windows to handle skew: duplicates are combined map-side, so even a row or key
that makes up a third of the data reaches the shuffle as one row per task. For large tables, only candidate
duplicates are aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.columns import aliased_exprs, quoted
from farehouse.operators.lookups import is_small
from farehouse.operators.sieve import BloomFilter
from farehouse.sources.schemas import LINEAGE
from farehouse.sources.scratch import materialize

# Added by `count_copies`: the number of source rows that each deduplicated row represents.
COPY_COUNT_COLUMN = "_copies"

# Duplicates match on these columns and few other trips do, so the Bloom prefilter reads only these.
_PREFILTER_COLUMNS = (
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pulocationid",
    "fare_amount",
)


def business_columns(trips: DataFrame) -> list[str]:
    """Return the columns used to compare rows: everything except lineage columns such as the source month."""
    return [name for name in trips.columns if name not in LINEAGE.names]


def drop_lineage_columns(trips: DataFrame) -> DataFrame:
    return trips.drop(*LINEAGE.names)


def count_copies(trips: DataFrame, sift: bool = True) -> DataFrame:
    """Deduplicate on the business columns, adding `COPY_COUNT_COLUMN` and keeping the earliest lineage, if any.

    Large file-backed inputs are eagerly prefiltered for duplicates and must return the same rows on every read. This
    replaces a full shuffle with two extra scans, so disable `sift` if the input has already been heavily filtered.
    """
    return reduce(DataFrame.union, count_copies_in_parts(trips, sift))


def count_copies_in_parts(trips: DataFrame, sift: bool = True) -> list[DataFrame]:
    """Return `count_copies` as disjoint parts, so later steps fuse with each scan. A union first copies every row."""
    # Keeping lineage forces a sort-based aggregation, which is cheapest when the first key has high cardinality.
    key = sorted(
        business_columns(trips), key=lambda name: name != "tpep_pickup_datetime"
    )
    if not (sift and trips.inputFiles()) or is_small(trips):
        return [_deduplicate_with_counts(trips, key)]
    bloom_key = _PREFILTER_COLUMNS if set(_PREFILTER_COLUMNS) <= set(key) else key
    bloom = BloomFilter.of_repeats(
        trips.select(*map(quoted, bloom_key)), partial(materialize, purpose="repeats")
    )
    unique_df = _normalize_negative_zeros(bloom.passed(trips), key).selectExpr(
        "*", f"1L AS {COPY_COUNT_COLUMN}"
    )
    return [unique_df, _deduplicate_with_counts(bloom.caught(trips), key)]


def drop_repeats(trips: DataFrame, sift: bool = True) -> DataFrame:
    """Deduplicate like `count_copies`, without the count column."""
    return count_copies(trips, sift).drop(COPY_COUNT_COLUMN)


def filter_unique_rows(rows: DataFrame, duplicate_filter: BloomFilter) -> DataFrame:
    """Return rows not flagged as possible duplicates, normalising negative zeros in the key as `groupBy` would."""
    return _normalize_negative_zeros(
        duplicate_filter.passed(rows), duplicate_filter.key.names
    )


def _normalize_negative_zeros(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    float_columns = [
        (name, dtype)
        for name, dtype in rows.dtypes
        if name in key and dtype in ("float", "double")
    ]
    return rows.withColumns(
        {name: F.expr(f"{quoted(name)} + {dtype}(0)") for name, dtype in float_columns}
    )


def deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], precedence: Sequence[str] = (), **totals: str
) -> DataFrame:
    """Keep the first row per key, in ascending order of `precedence` and then all other columns, nulls first.

    The ordering is total, so the result is deterministic across task retries and reruns. `totals` maps additional
    column names to SQL aggregates computed over all rows of each key.
    """
    return _deduplicate_with_counts(rows, key, precedence, **totals).drop(
        COPY_COUNT_COLUMN
    )


def _deduplicate_with_counts(
    rows: DataFrame, key: Sequence[str], precedence: Sequence[str] = (), **totals: str
) -> DataFrame:
    aggregates = {**totals, COPY_COUNT_COLUMN: "count(*)"}
    if order_columns := [
        name for name in dict.fromkeys([*precedence, *rows.columns]) if name not in key
    ]:
        aggregates["_least"] = f"min(struct({', '.join(map(quoted, order_columns))}))"
    select_exprs = [
        quoted(name) if name in key else f"_least.{quoted(name)}"
        for name in rows.columns
    ]
    return (
        rows.groupBy(*map(quoted, key))
        .agg(*aliased_exprs(**aggregates))
        .selectExpr(*select_exprs, *totals, COPY_COUNT_COLUMN)
    )
