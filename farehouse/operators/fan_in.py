"""Limit fan-in for aggregations that merge all partial results in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame

TASKS_PER_CORE = 2

# Lower bound for autoscaling clusters that have not yet scaled up at planning time.
MIN_TASKS = 1024


def coalesce_for_fan_in(df: DataFrame) -> DataFrame:
    """Cap the partition count based on cluster size rather than data size, without a shuffle.

    Every task sends its sketch or top-N rows to a single merge task. With a million tasks, these
    partial results would be a large table themselves.
    """
    return df.coalesce(
        max(MIN_TASKS, TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism)
    )
