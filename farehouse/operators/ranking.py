"""Exact order statistics per group, for groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.columns import aliased_exprs
from farehouse.operators.lookups import broadcast_if_small
from farehouse.sources.scratch import materialize, temporary_tables

# Maximum number of values per group to sort in a single task.
MAX_SORTED_VALUES = 1_000_000
HISTOGRAM_BUCKETS = 1024
NUM_SALT_BUCKETS = 1024


def top_n_per_group(
    df: DataFrame,
    group_columns: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1 in `rank_column`.

    For small `n`, Spark also applies the limit before the shuffle, so each task sends at most `n` rows
    of a skewed group. For larger `n`, groups are salted and the limit is first applied per salt bucket.
    """

    def limit_per_partition(
        candidates_df: DataFrame, *partition_by: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return candidates_df.withColumn(rank_column, row_number).where(
            F.col(rank_column) <= n
        )

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_partition(
            df, *group_columns, F.pmod(F.xxhash64(*df.columns), F.lit(NUM_SALT_BUCKETS))
        )
    return limit_per_partition(df, *group_columns)


def compute_lower_medians(
    df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    max_sorted_values: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Return each group's non-null count (`size`) and exact lower `median`, at position ceil(size / 2).

    Each group tracks a search range containing its median. While any range has too many values to sort,
    another pass builds a histogram within each range and narrows it to the bucket containing the median.
    `df` is scanned once per pass, so it should be materialized. Group columns must not be null.
    """
    values_df = df.selectExpr(*group_columns, f"{value_column} AS value").where(
        "value IS NOT NULL"
    )
    ranges_df = values_df.groupBy(*group_columns).agg(
        *aliased_exprs(
            size="count(*)",
            position="ceil(count(*) / 2)",
            held="count(*)",
            low="min(value)",
            high="max(value)",
        )
    )
    with temporary_tables(df.sparkSession, "brackets") as materializer:
        ranges_df = materializer(ranges_df)
        while not ranges_df.where(
            f"held > {max_sorted_values:d} AND low < high"
        ).isEmpty():
            ranges_df = materializer(
                _narrow_search_ranges(
                    values_df, ranges_df, group_columns, _histogram_bucket()
                )
            )
        medians_df = _narrow_search_ranges(
            values_df, ranges_df, group_columns, F.col("value")
        ).selectExpr(*group_columns, "size", "low AS median")
        return materialize(medians_df, "medians")


def _histogram_bucket() -> Column:
    """Return a histogram bucket index that is monotonically non-decreasing in `value`.

    Each range bound gets its own bucket. This guarantees progress on every pass and first splits off
    infinite or NaN bounds, which cannot be used for interpolation.
    """
    fraction = (
        "coalesce(nanvl(try_divide(value / 2 - low / 2, high / 2 - low / 2), 0), 0)"
    )
    return F.expr(
        f"CASE value WHEN low THEN -1 WHEN high THEN {HISTOGRAM_BUCKETS + 1}"
        f" ELSE floor({fraction} * {HISTOGRAM_BUCKETS}) END"
    )


def _narrow_search_ranges(
    values_df: DataFrame,
    ranges_df: DataFrame,
    group_columns: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Narrow each search range to the bucket containing its target `position`."""
    in_range_df = values_df.join(
        broadcast_if_small(ranges_df), list(group_columns)
    ).where("value BETWEEN low AND high")
    buckets_df = in_range_df.groupBy(
        *group_columns, "size", "position", bucket.alias("bucket")
    ).agg(*aliased_exprs(held="count(*)", low="min(value)", high="max(value)"))
    preceding_count = F.sum("held").over(
        Window.partitionBy(*group_columns).orderBy("bucket")
    ) - F.col("held")
    relative_positions_df = buckets_df.withColumn(
        "position", F.col("position") - preceding_count
    )
    return relative_positions_df.where("position BETWEEN 1 AND held").drop("bucket")
