"""Exactly-once streaming sinks: stopping a query at any point neither loses nor duplicates rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from farehouse.session import DEFAULT_SETTINGS, OPEN_WRITERS_SETTING, overridden
from farehouse.sources.files import PARQUET_OPTIONS
from farehouse.sources.schemas import RAW_TRIP
from farehouse.sources.tables import MonthlyTable, PartitionedTable

# Keep state off-heap in RocksDB and checkpoint only each batch's changes, unless the session overrides these defaults.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming job.

    `every` is the trigger interval, such as "1 minute". If unset, the job processes all available data and stops.
    `files_per_batch` splits a backlog across multiple micro-batches.
    `state_partitions` overrides the session's shuffle partitions and cannot change after the first run.
    `layout` is the raw file schema. A file with extra columns fails the job until they are added here.
    """

    every: str | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None
    layout: StructType = field(default_factory=lambda: RAW_TRIP)


CATCH_UP = StreamSettings()

MergeFunction = Callable[[PartitionedTable, DataFrame], None]


def append_to(
    table: MonthlyTable, df: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Append a stream to a table with exactly-once semantics.

    Readers see only the files recorded in the file sink's metadata log. A table must therefore be written
    either by a stream or by batch jobs, and each refuses to write to the other's tables.
    """
    if table.months() and not table.is_streamed():
        raise RuntimeError(
            f"The table {table.path} holds rows of batch jobs, which a stream would hide."
        )
    table.create(df.schema)
    table.widen(df.schema)
    writer = df.writeStream.format("parquet").options(
        **PARQUET_OPTIONS, path=table.path
    )
    return start_query(
        table.spark, writer.partitionBy(*table.partition_columns), table.path, settings
    )


def merge_into(
    table: PartitionedTable,
    df: DataFrame,
    merge: MergeFunction,
    settings: StreamSettings,
) -> StreamingQuery:
    """Merge each micro-batch's new and updated rows into a table. `merge` must be idempotent to handle replays."""
    table.widen(df.schema)
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: merge(table, batch)
    )
    return start_query(table.spark, writer, table.path, settings)


def start_query(
    spark: SparkSession, writer: DataStreamWriter, path: str, settings: StreamSettings
) -> StreamingQuery:
    """Start a streaming query with its checkpoint directory next to `path`, on the same storage."""
    trigger = (
        {"processingTime": settings.every} if settings.every else {"availableNow": True}
    )
    defaults = {
        **STATE_SETTINGS,
        OPEN_WRITERS_SETTING: DEFAULT_SETTINGS[OPEN_WRITERS_SETTING],
    }
    overrides = {key: spark.conf.get(key, value) for key, value in defaults.items()}
    if settings.state_partitions:
        overrides["spark.sql.shuffle.partitions"] = str(settings.state_partitions)
    # A query copies the session config at startup, so the caller's config can be restored immediately.
    with overridden(spark, overrides):
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{path}_checkpoint")
            .start()
        )
