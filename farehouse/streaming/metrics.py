"""Streaming metrics. Each micro-batch upserts the changed groups, so a trip updates its day however late it arrives.

The input is already deduplicated, so the only state is one row per group, bounded by the date range of the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farehouse.functions.columns import aliased_exprs
from farehouse.months import with_month_of
from farehouse.operators import cleaning
from farehouse.operators.modeling import compute_daily_metrics
from farehouse.operators.rules import PICKUP_IN_SOURCE_MONTH, TRIP_RULES, fails_any
from farehouse.plans.lakehouse import Lakehouse
from farehouse.plans.silver import read_zone_lookup
from farehouse.plans.upsert import upsert
from farehouse.sources.tables import MonthlyTable
from farehouse.streaming.sinks import CATCH_UP, StreamSettings, merge_into

DEMAND_WINDOW = "60 minutes"
DEMAND_SLIDE = "15 minutes"

# Alert when a vendor has at least this many rows in a day and more than this percentage fail validation.
ALERT_MIN_ROWS = 5
ALERT_FAILED_PERCENT = 20

_PICKUP_DATE = "CAST(tpep_pickup_datetime AS DATE) AS pickup_date"


def start_daily_metrics(
    lake: Lakehouse, settings: StreamSettings = CATCH_UP
) -> StreamingQuery:
    """Incrementally update daily trip counts, revenue and averages."""
    daily_df = compute_daily_metrics(
        _read_valid_stream(lake, settings), F.expr(_PICKUP_DATE)
    )
    return _start_aggregate_upsert(
        lake.live_daily_metrics, daily_df, ["pickup_date"], settings
    )


def start_borough_demand(
    lake: Lakehouse, settings: StreamSettings = CATCH_UP
) -> StreamingQuery:
    """Aggregate trip counts and revenue per pickup borough over a one-hour window that slides every 15 minutes."""
    window = F.window("tpep_pickup_datetime", DEMAND_WINDOW, DEMAND_SLIDE)
    demand_df = (
        _read_valid_stream(lake, settings)
        .groupBy(window, F.col("pickup_borough").alias("borough"))
        .agg(
            *aliased_exprs(
                trip_count="count(*)", total_revenue="coalesce(sum(total_amount), 0)"
            )
        )
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
        )
    )
    return _start_aggregate_upsert(
        lake.live_borough_demand, demand_df, ["window_start", "borough"], settings
    )


def start_vendor_alerts(
    lake: Lakehouse, settings: StreamSettings = CATCH_UP
) -> StreamingQuery:
    """Publish the validation failure count and an alert flag per day and vendor.

    Later rows can clear an alert.
    """
    alerts_df = (
        cleaning.with_zones(
            _read_in_month_stream(lake, settings), read_zone_lookup(lake)
        )
        .groupBy(F.expr(_PICKUP_DATE), "vendorid")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(fails_any(TRIP_RULES)).alias("failed_rows"),
        )
        .selectExpr(
            "*",
            f"row_count >= {ALERT_MIN_ROWS} AND 100 * failed_rows > {ALERT_FAILED_PERCENT} * row_count AS is_alert",
        )
    )
    return _start_aggregate_upsert(
        lake.live_vendor_alerts, alerts_df, ["pickup_date", "vendorid"], settings
    )


def _read_in_month_stream(lake: Lakehouse, settings: StreamSettings) -> DataFrame:
    """Stream the deduplicated trips picked up within their source month. Other pickup dates are unreliable."""
    return lake.distinct_trips.read_stream(settings.files_per_batch).where(
        PICKUP_IN_SOURCE_MONTH.demand
    )


def _read_valid_stream(lake: Lakehouse, settings: StreamSettings) -> DataFrame:
    return cleaning.to_silver(
        cleaning.valid_trips(
            _read_in_month_stream(lake, settings), read_zone_lookup(lake)
        )
    )


def _start_aggregate_upsert(
    table: MonthlyTable, agg_df: DataFrame, key: Sequence[str], settings: StreamSettings
) -> StreamingQuery:
    """Upsert changed groups, partitioned by the month of `key[0]`. Rows hold totals, so replays are idempotent."""
    return merge_into(
        table, with_month_of(agg_df, key[0]), partial(upsert, key=key), settings
    )
