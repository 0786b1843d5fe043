"""Schema validation of incoming files to avoid dropping columns, and shared deduplication for downstream streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farehouse.months import MONTH_COLUMNS, collect_distinct_months
from farehouse.operators.dedupe import business_columns
from farehouse.plans.lakehouse import Lakehouse
from farehouse.plans.upsert import insert_missing
from farehouse.sources.landing import require_all_columns_read
from farehouse.sources.scratch import temporary_tables
from farehouse.sources.tables import PartitionedTable
from farehouse.streaming.sinks import CATCH_UP, StreamSettings, merge_into, start_query


def start_distinct_trips(
    lake: Lakehouse, settings: StreamSettings = CATCH_UP
) -> StreamingQuery:
    """Deduplicate incoming rows, appending the first occurrence of each to the distinct trips table.

    A row is shuffled and compared in full only if its fingerprint recurs in the batch or in the stored rows for the
    batch's months. The target table is the only state, so there is no watermark and late data is never dropped.
    """
    raw_df = lake.landing.read_stream(settings.layout, settings.files_per_batch)
    return merge_into(lake.distinct_trips, raw_df, _append_unseen_rows, settings)


def start_layout_check(
    lake: Lakehouse, settings: StreamSettings = CATCH_UP
) -> StreamingQuery:
    """Fail on files with undeclared columns. Runs separately because bronze's file sink cannot inspect its batches."""
    raw_df = lake.landing.read_stream(settings.layout, settings.files_per_batch)
    sources_df = raw_df.select("source_file")
    writer = sources_df.writeStream.foreachBatch(
        lambda batch, _: require_all_columns_read(batch, raw_df.columns)
    )
    return start_query(lake.spark, writer, f"{lake.bronze.path}_layout", settings)


def _append_unseen_rows(table: PartitionedTable, batch: DataFrame) -> None:
    # Every scan of a micro-batch decodes all its columns, so collect the source files and months in one pass.
    with temporary_tables(table.spark, "sources") as materialize:
        sources_df = materialize(batch.select("source_file", *MONTH_COLUMNS).distinct())
        require_all_columns_read(sources_df, batch.columns)
        insert_missing(
            table, batch, business_columns(batch), collect_distinct_months(sources_df)
        )
