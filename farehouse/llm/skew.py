"""Joins and running totals that keep partitions balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.operators.lookups import is_small
from farehouse.sources.scratch import Materializer

MAX_BROADCAST_ROWS = 500_000

# Hot keys are salted so that this many salt buckets fit in an average shuffle partition.
PARTS_PER_PARTITION = 4


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping one copy of each join key column."""
    key_aliases = {key: f"other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(other.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def attach(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    weight: str | None = None,
    spread: Sequence[str] = (),
) -> DataFrame:
    """Join `rows` to a materialized `lookup` table that has one row per join key.

    The lookup is broadcast if both its row count and byte size are small. Otherwise both sides are shuffled. For
    skewed keys, set `weight` to a lookup column proportional to each key's row count; rows with hot keys are then
    salted by hashing the `spread` columns. The number of hot keys is bounded, because each must account for a
    minimum fraction of the total weight.
    """
    if is_small(lookup) and lookup.count() <= MAX_BROADCAST_ROWS:
        return null_safe_join(rows, F.broadcast(lookup), keys, how)
    if weight is None:
        return null_safe_join(rows, lookup, keys, how)
    n_buckets = PARTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    total_weight = lookup.agg(F.sum(weight)).first()[0] or 1
    lookup = lookup.withColumn(
        "salts", F.floor(F.col(weight) * (n_buckets / total_weight)) + 1
    )
    hot_keys = F.broadcast(lookup.where("salts > 1").select(*keys, "salts"))
    salt = F.coalesce(F.pmod(F.xxhash64(*spread), F.col("salts")), F.lit(0))
    salted = (
        null_safe_join(rows, hot_keys, keys, "left")
        .withColumn("salt", salt)
        .drop("salts")
    )
    replicated = lookup.withColumn(
        "salt", F.expr("explode(sequence(0, salts - 1))")
    ).drop("salts")
    return null_safe_join(salted, replicated, [*keys, "salt"], how).drop("salt")


def running_total(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value: str,
    store: Materializer,
) -> DataFrame:
    """Add `before`, the exclusive cumulative sum of the SQL expression `value` per group, ordered by `order_cols`.

    Rows are range-partitioned so that a large group is sorted across many tasks. Only a group that starts in an
    earlier partition needs an offset, and each partition has at most one such group.
    """
    partitioned = store(
        rows.repartitionByRange(*group_cols, *order_cols).withColumn(
            "stretch", F.spark_partition_id()
        )
    )
    totals = partitioned.groupBy(*group_cols, "stretch").agg(
        F.sum(F.expr(value)).alias("total")
    )
    preceding_partitions = (
        Window.partitionBy(*group_cols)
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *group_cols,
        "stretch",
        F.sum("total").over(preceding_partitions).alias("carried"),
    )
    with_offsets = null_safe_join(
        partitioned,
        F.broadcast(offsets.where("carried IS NOT NULL")),
        [*group_cols, "stretch"],
        "left",
    )
    preceding_rows = (
        Window.partitionBy(*group_cols, "stretch")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_sum = F.zeroifnull("carried") + F.zeroifnull(
        F.sum(F.expr(value)).over(preceding_rows)
    )
    return with_offsets.withColumn("before", cumulative_sum).drop("stretch", "carried")
