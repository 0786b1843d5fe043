"""Row-level upserts and inserts for partitioned tables.

Matching keys are found by reading only the key columns of the partitions affected by the batch. A Bloom filter
lets rows with no key conflict bypass joins and aggregations. Only partitions in which an existing row is
replaced are rewritten; the others are appended to.

Keys are matched within a partition. This is sufficient when the key determines the partition, as a trip ID does.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import Literal, NamedTuple, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.columns import quoted
from farehouse.operators.dedupe import deduplicate_by_key, filter_unique_rows
from farehouse.operators.lookups import broadcast_if_small, is_small
from farehouse.operators.sieve import BloomFilter
from farehouse.sources.scratch import Materializer, temporary_tables
from farehouse.sources.tables import PartitionedTable

DuplicateKeyPolicy = Literal["keep_least", "keep_all", "error"]

# Rebalance batches up to this size by partition; otherwise every task would write a small file to every partition.
GATHER_LIMIT_BYTES = 128 * 1024 * 1024


class DuplicateKeyError(ValueError):
    """Raised when a batch contains duplicate keys."""


class _StagedBatch(NamedTuple):
    """Materialized rows and the target table partitions they belong to."""

    rows: DataFrame
    partitions: set[tuple]

    @classmethod
    def of(
        cls, df: DataFrame, table: PartitionedTable, materializer: Materializer
    ) -> _StagedBatch:
        staged_df = materializer(df)
        return cls(staged_df, _collect_partitions(staged_df, table))


def upsert(
    table: PartitionedTable,
    batch: DataFrame,
    key: Sequence[str],
    collisions: DuplicateKeyPolicy = "keep_least",
) -> None:
    """Upsert a batch: replace all existing rows with a matching key, insert new keys, and keep unmatched rows.

    `collisions` controls how duplicate keys within the batch are handled: keep the first row when sorted by all
    columns, keep all rows, or raise an error. Key matching is null-safe. New columns are added to the table.
    """
    if collisions not in get_args(DuplicateKeyPolicy):
        raise ValueError(f"Unknown collision policy {collisions!r}.")
    merge_key = [*key, *table.partition_columns]
    table.create(batch.schema)
    with temporary_tables(table.spark, "batch") as materializer:
        source = _StagedBatch.of(batch, table, materializer)
        changes_df = (
            _deduplicate_by_key(source.rows, merge_key, materializer)
            if collisions == "keep_least"
            else source.rows
        )
        keys_df = changes_df.select(*merge_key)
        if collisions == "error" and (
            duplicate := keys_df.groupBy(*merge_key).count().where("count > 1").first()
        ):
            raise DuplicateKeyError(
                f"The batch has several rows for one key: {duplicate.asDict()}."
            )
        matched_keys_df = _find_existing_keys(
            table,
            source.partitions,
            keys_df.distinct() if collisions == "keep_all" else keys_df,
        )
        _apply_changes(
            table,
            source,
            changes_df,
            _StagedBatch.of(matched_keys_df, table, materializer),
            materializer,
        )


def upsert_by_precedence(
    table: PartitionedTable,
    batch: DataFrame,
    key: Sequence[str],
    precedence: Sequence[str],
) -> None:
    """Upsert a batch, keeping the existing or incoming row that sorts first by `precedence` for each key.

    Taking the minimum is commutative and idempotent, so batches can arrive out of order or be replayed.
    """
    merge_key = [*key, *table.partition_columns]
    table.create(batch.schema)
    with temporary_tables(table.spark, "batch") as materializer:
        source = _StagedBatch.of(batch, table, materializer)
        # The flag is the last column and is null for existing rows, so they sort before identical incoming rows.
        flagged_df = source.rows.withColumn("_is_offered", F.lit(True))
        versions_df = table.read_partitions(source.partitions).unionByName(
            flagged_df, allowMissingColumns=True
        )
        duplicate_filter = BloomFilter.of_repeats(
            versions_df.select(*merge_key), materializer
        )
        deduplicated_df = deduplicate_by_key(
            duplicate_filter.caught(versions_df),
            merge_key,
            precedence,
            _replaces="bool_or(_is_offered IS NULL)",
        )
        accepted_df = materializer(
            deduplicated_df.where("_is_offered").drop("_is_offered")
        )
        changes_df = filter_unique_rows(source.rows, duplicate_filter).unionByName(
            accepted_df.drop("_replaces"), allowMissingColumns=True
        )
        replaced_keys_df = accepted_df.where("_replaces").select(*merge_key)
        _apply_changes(
            table,
            source,
            changes_df,
            _StagedBatch(
                replaced_keys_df, _collect_partitions(replaced_keys_df, table)
            ),
            materializer,
        )


def insert_missing(
    table: PartitionedTable,
    batch: DataFrame,
    key: Sequence[str],
    partitions: Collection[tuple] = (),
) -> None:
    """Append the batch row that sorts first for each key missing from the table, without rewriting any files.

    Replaying a batch, even after a partial commit, inserts only the keys that are still missing.
    The batch is not materialized, so it must return the same rows on every read. Passing the affected
    `partitions` saves one scan of the batch.
    """
    table.widen(batch.schema)
    batch_keys_df = batch.select(*map(quoted, key))
    existing_keys_df = table.read_partitions(
        partitions or _collect_partitions(batch, table)
    ).select(*map(quoted, key))
    with temporary_tables(table.spark, "batch") as materializer:
        duplicate_filter = BloomFilter.of_repeats(
            existing_keys_df.union(batch_keys_df), materializer
        )
        missing_df = _join_on_keys(
            deduplicate_by_key(duplicate_filter.caught(batch), key),
            duplicate_filter.caught(existing_keys_df),
            "left_anti",
        )
        table.append(filter_unique_rows(batch, duplicate_filter).union(missing_df))


def _deduplicate_by_key(
    df: DataFrame, key: Sequence[str], materializer: Materializer
) -> DataFrame:
    if is_small(df):
        return deduplicate_by_key(df, key)
    duplicate_filter = BloomFilter.of_repeats(df.select(*key), materializer)
    return filter_unique_rows(df, duplicate_filter).union(
        deduplicate_by_key(duplicate_filter.caught(df), key)
    )


def _apply_changes(
    table: PartitionedTable,
    source: _StagedBatch,
    changes_df: DataFrame,
    replaced_keys: _StagedBatch,
    materializer: Materializer,
) -> None:
    """Write `changes_df`, the rows selected from `source`, and remove the existing rows they replace."""

    def get_partition_changes(partitions: Collection[tuple]) -> DataFrame:
        partition_keys = [" ".join(map(str, partition)) for partition in partitions]
        filtered_df = changes_df.where(
            F.concat_ws(" ", *table.partition_columns).isin(partition_keys)
        )
        should_rebalance = is_small(source.rows, GATHER_LIMIT_BYTES)
        return (
            filtered_df.hint("rebalance", *table.partition_columns)
            if should_rebalance
            else filtered_df
        )

    if partitions_to_rewrite := replaced_keys.partitions:
        unchanged_df = _exclude_keys(
            table.read_partitions(partitions_to_rewrite),
            replaced_keys.rows,
            materializer,
        )
        table.put_partitions(
            unchanged_df.unionByName(
                get_partition_changes(partitions_to_rewrite), allowMissingColumns=True
            )
        )
    if partitions_to_append := source.partitions - partitions_to_rewrite:
        table.append(get_partition_changes(partitions_to_append))


def _collect_partitions(df: DataFrame, table: PartitionedTable) -> set[tuple]:
    return set(map(tuple, df.select(*table.partition_columns).distinct().collect()))


def _exclude_keys(
    df: DataFrame, distinct_keys_df: DataFrame, materializer: Materializer
) -> DataFrame:
    if is_small(distinct_keys_df):
        return _join_on_keys(df, distinct_keys_df, "left_anti")
    bloom_filter = BloomFilter.of_keys(distinct_keys_df, materializer)
    return bloom_filter.passed(df).union(
        _join_on_keys(bloom_filter.caught(df), distinct_keys_df, "left_anti")
    )


def _find_existing_keys(
    table: PartitionedTable, partitions: Collection[tuple], keys_df: DataFrame
) -> DataFrame:
    existing_keys_df = table.read_partitions(partitions).select(
        *map(quoted, keys_df.columns)
    )
    return _join_on_keys(existing_keys_df, keys_df, "left_semi").distinct()


def _join_on_keys(df: DataFrame, distinct_keys_df: DataFrame, how: str) -> DataFrame:
    join_condition = " AND ".join(
        f"given.{name} <=> wanted.{name}"
        for name in map(quoted, distinct_keys_df.columns)
    )
    return df.alias("given").join(
        broadcast_if_small(distinct_keys_df).alias("wanted"),
        F.expr(join_condition),
        how,
    )
