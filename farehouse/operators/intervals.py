"""Compute the peak concurrency of time intervals without a global sort of the input."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.columns import aliased_exprs


def daily_peak_overlap(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Return the `started` count, `peak` concurrency and earliest `peak_at` for each `day` on which intervals start.

    Intervals are half-open, [start, end), and may span any number of days.

    Each time bucket is summarised by its net change in open intervals and its peak relative to the start of
    the bucket. These summaries are mergeable, so timestamps are rolled up into minutes and minutes into
    days. Rows with the same timestamp are combined before the first shuffle, and a window partition holds
    at most the distinct timestamps of a minute, the minutes of a day, or one row per day.
    """
    # Emit a zero-change event at midnight of each start day, since intervals from earlier days may set the peak there.
    midnight = f"CAST(CAST({start} AS DATE) AS TIMESTAMP_NTZ)"
    events = intervals.selectExpr(
        f"stack(3, {start}, 1, {end}, -1, {midnight}, 0) AS (peak_at, change)"
    )
    timestamp_totals = events.groupBy("peak_at").agg(
        *aliased_exprs(
            started="count_if(change > 0)", net="sum(change)", peak="sum(change)"
        )
    )
    timestamp_totals = timestamp_totals.selectExpr(
        "*",
        "CAST(peak_at AS DATE) AS day",
        "hour(peak_at) * 60 + minute(peak_at) AS minute",
    )
    daily_totals = _roll_up(_roll_up(timestamp_totals, ["day", "minute"]), ["day"])
    return (
        _rebase_peaks(daily_totals, [])
        .where("started > 0")
        .select("day", "started", "peak", "peak_at")
    )


def _rebase_peaks(buckets: DataFrame, period: list[str]) -> DataFrame:
    """Express each bucket's peak relative to the start of its period instead of the start of the bucket."""
    running_total = F.sum("net").over(Window.partitionBy(*period).orderBy("peak_at"))
    return buckets.withColumn("peak", running_total - F.col("net") + F.col("peak"))


def _roll_up(buckets: DataFrame, period: list[str]) -> DataFrame:
    """Aggregate consecutive time buckets into one row per period."""
    rebased = _rebase_peaks(buckets, period).withColumn(
        "highest", F.max("peak").over(Window.partitionBy(*period))
    )
    return rebased.groupBy(*period).agg(
        *aliased_exprs(
            peak_at="min(peak_at) FILTER (WHERE peak = highest)",
            started="sum(started)",
            net="sum(net)",
            peak="max(peak)",
        )
    )
