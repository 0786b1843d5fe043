"""Streaming jobs that load the bronze, silver, quarantine and fact tables from files in the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farehouse.operators import cleaning, modeling
from farehouse.plans.lakehouse import Lakehouse
from farehouse.plans.silver import read_zone_lookup
from farehouse.plans.upsert import upsert_by_precedence
from farehouse.sources.landing import require_all_columns_read
from farehouse.streaming.sinks import CATCH_UP, StreamSettings, append_to, start_query

# Ascending sort order that selects a trip's current version: corrections before originals, then tie-breakers.
VERSION_PRECEDENCE = ("delivery_rank", "payment_type_id", "extra", "tolls_amount")


def start_bronze(
    lake: Lakehouse, settings: StreamSettings = CATCH_UP
) -> StreamingQuery:
    """Ingest every incoming row into bronze exactly once. The job is stateless and does not shuffle."""
    return append_to(
        lake.bronze,
        lake.landing.read_stream(settings.layout, settings.files_per_batch),
        settings,
    )


def start_silver(
    lake: Lakehouse, settings: StreamSettings = CATCH_UP
) -> StreamingQuery:
    """Append valid, deduplicated trips to silver.

    This job and `start_quarantine` are stateless and write disjoint rows, so each has its own exactly-once
    commit and neither can leave the other partially written. Both use the zone lookup loaded at startup,
    so let them catch up and stop them before delivering a new version of it.
    """
    distinct_df = lake.distinct_trips.read_stream(settings.files_per_batch)
    return append_to(
        lake.silver,
        cleaning.to_silver(cleaning.valid_trips(distinct_df, read_zone_lookup(lake))),
        settings,
    )


def start_quarantine(
    lake: Lakehouse, settings: StreamSettings = CATCH_UP
) -> StreamingQuery:
    """Append the deduplicated trips that `start_silver` rejects to the quarantine table."""
    invalid_df = cleaning.invalid_trips(
        lake.distinct_trips.read_stream(settings.files_per_batch),
        read_zone_lookup(lake),
    )
    return append_to(lake.quarantine, cleaning.to_quarantine(invalid_df), settings)


def start_fact_upsert(
    lake: Lakehouse, settings: StreamSettings = CATCH_UP
) -> StreamingQuery:
    """Upsert original deliveries and corrections into the live fact table, keeping one current row per trip ID.

    Rows are never deleted, and the table is the only state. A row is replaced only by a version with higher
    precedence, so a correction may arrive before its original and replaying a batch is idempotent. Each batch
    reads only the daily partitions it affects and rewrites only those in which a row is replaced.
    """
    landing_zones = lake.landing, lake.corrections
    originals_df, corrections_df = (
        zone.read_stream(settings.layout, settings.files_per_batch)
        for zone in landing_zones
    )
    deliveries_df = originals_df.selectExpr(
        "*", "'first' AS delivery", "2 AS delivery_rank"
    ).unionByName(
        corrections_df.selectExpr("*", "'reissue' AS delivery", "1 AS delivery_rank")
    )
    valid = cleaning.valid_trips(deliveries_df, read_zone_lookup(lake))

    def upsert_batch(batch: DataFrame, _: int) -> None:
        require_all_columns_read(batch)
        upsert_by_precedence(
            lake.live_fact, _to_fact_rows(batch), ["trip_id"], VERSION_PRECEDENCE
        )

    lake.live_fact.widen(_to_fact_rows(valid).schema)
    return start_query(
        lake.spark,
        valid.writeStream.foreachBatch(upsert_batch),
        lake.live_fact.path,
        settings,
    )


def _to_fact_rows(valid: DataFrame) -> DataFrame:
    return modeling.fact_rows(modeling.to_staging(cleaning.to_silver(valid)))
