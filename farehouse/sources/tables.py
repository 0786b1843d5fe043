"""Tables backed by Parquet directories. All lake I/O goes through this module, and all changes use Spark's writer."""

from __future__ import annotations

import hashlib
import json
import secrets
import threading
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farehouse.functions.clock import source_year_month
from farehouse.functions.columns import aliased_exprs
from farehouse.months import MONTH_COLUMNS, Month, in_months
from farehouse.session import enable_concurrent_writers
from farehouse.sources import files
from farehouse.sources.literals import create_literal_df
from farehouse.sources.scratch import temporary_tables

SCHEMA_FILE = "_schema.json"

# Metadata log in which Spark's streaming file sink records the committed files.
STREAM_LOG = "_spark_metadata"


def list_month_partitions(
    spark: SparkSession, root: str, file_pattern: str
) -> list[Month]:
    """List the month partitions under `root` that contain a matching file, oldest first, without opening any files."""
    return sorted(
        Month(int(year.removeprefix("year=")), int(month.removeprefix("month=")))
        for year in files.names(spark, root, "year=[0-9]*")
        for month in files.names(spark, f"{root}/{year}", "month=[0-9]*")
        if any(files.names(spark, f"{root}/{year}/{month}", file_pattern))
    )


def read_file_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None
) -> DataFrame:
    """Read the Parquet files under a directory as a stream, processing each file once."""
    files.make_folder(spark, folder)
    # The default maxFileAge skips files a week older than the newest one, which could drop backfilled files.
    reader = spark.readStream.schema(schema).options(
        pathGlobFilter="*.parquet", maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def _assert_in_months(months: Collection[Month], value: Column) -> Column:
    """Build an expression that returns `value` for rows in `months` and raises an error for any other row."""
    message = F.format_string(
        "A row of %s-%s lies outside the months being replaced.", *MONTH_COLUMNS
    )
    return F.when(in_months(months), value).otherwise(F.raise_error(message))


class Table:
    """A Parquet table that supports full overwrites and appends.

    The schema is stored in a sidecar file, so reads do not have to merge the footers of all data files,
    and columns missing from older files are read as null. Before the first write, the table is empty
    and has the `declared` schema.
    """

    partition_columns: Sequence[str] = ()

    def __init__(
        self, spark: SparkSession, path: str, declared: StructType | None = None
    ):
        self.spark = spark
        self.path = path
        self.declared = declared
        self._schema_path = f"{path}/{SCHEMA_FILE}"
        self._schema_lock = threading.RLock()

    def exists(self) -> bool:
        return files.exists(self.spark, self._schema_path) or self._has_files()

    def is_streamed(self) -> bool:
        """Return whether the table is a streaming file sink. If so, readers see only files the stream committed."""
        return files.exists(self.spark, f"{self.path}/{STREAM_LOG}")

    def schema(self) -> StructType:
        """Return the stored schema, or the merged file schemas if another tool wrote the directory."""
        with self._schema_lock:
            if schema_json := files.read_text(self.spark, self._schema_path):
                return StructType.fromJson(json.loads(schema_json))
            if self._has_files():
                return (
                    self.spark.read.option("mergeSchema", True)
                    .parquet(self.path)
                    .schema
                )
        if self.declared is None:
            raise FileNotFoundError(f"The table {self.path} has not been built yet.")
        return self.declared

    def has_column(self, name: str) -> bool:
        return name in self.schema().names

    def create(self, schema: StructType | None = None) -> None:
        """Create an empty table if it does not exist. `schema` defaults to the declared schema."""
        with self._schema_lock:
            if not self.exists():
                self._store_schema(schema or self.schema())

    def widen(self, schema: StructType) -> StructType:
        """Append any new columns in `schema` to the table schema and return the merged schema."""
        with self._schema_lock:
            exists = self.exists()
            current_schema = self.schema() if exists or self.declared else StructType()
            existing_names = {name.lower() for name in current_schema.names}
            new_fields = [
                field
                for field in schema.toNullable()
                if field.name.lower() not in existing_names
            ]
            merged_schema = StructType([*current_schema, *new_fields])
            if new_fields or not exists:
                self._store_schema(merged_schema)
        return merged_schema

    def read(self) -> DataFrame:
        return self._scan([self.path] if self.exists() else [])

    def read_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read an append-only table as a stream."""
        schema = self.schema()
        # Micro-batches put partition columns last, even if no partitions existed when the stream started.
        scan_schema = StructType(
            sorted(schema, key=lambda field: field.name in self.partition_columns)
        )
        return read_file_stream(self.spark, self.path, scan_schema, files_per_batch).to(
            schema
        )

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the table's data and schema, and return the number of rows written.

        The new data is fully materialized before the existing data is modified, so a rebuild that fails on
        its input leaves the table unchanged, and `df` may be derived from the table itself.
        """
        with temporary_tables(self.spark, "rebuild") as materialize:
            row_count = self._write_counted(
                materialize(df) if self._has_files() else df, "overwrite"
            )
        self._store_schema(df.schema)
        return row_count

    def append(self, df: DataFrame) -> int:
        """Append rows without rewriting existing data, and return the number of rows written."""
        return self._write_counted(self._conform(df), "append")

    def _has_files(self) -> bool:
        return any(files.names(self.spark, self.path, files.DATA_FILE_GLOB))

    def _require_batch_table(self) -> None:
        if self.is_streamed():
            raise RuntimeError(
                f"The table {self.path} belongs to a stream; a batch job cannot change it."
            )

    def _store_schema(self, schema: StructType) -> None:
        with self._schema_lock:
            files.write_text(self.spark, self._schema_path, schema.toNullable().json())

    def _conform(self, df: DataFrame) -> DataFrame:
        """Add any new columns in `df` to the table schema, then conform `df` to that schema."""
        return df.to(self.widen(df.schema))

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = self.schema()
        if not paths:
            return create_literal_df(self.spark, [], schema)
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.to(schema) if self.partition_columns else df

    def _write_counted(
        self, df: DataFrame, mode: str, overwrite_mode: str = "static"
    ) -> int:
        observation = Observation()
        self._write(
            df.observe(observation, *aliased_exprs(rows="count(*)")),
            mode,
            overwrite_mode,
        )
        return observation.get["rows"]

    def _write(self, df: DataFrame, mode: str, overwrite_mode: str = "static") -> None:
        self._require_batch_table()
        enable_concurrent_writers(df.sparkSession)
        writer = df.write.mode(mode).options(
            **files.PARQUET_OPTIONS, partitionOverwriteMode=overwrite_mode
        )
        # Writes with the same attempt ID share a staging directory and would commit files left by a crashed write.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.partitionBy(*self.partition_columns).parquet(self.path)


class PartitionedTable(Table):
    """A table with Hive-style partitioning on `partition_columns`."""

    def read_partitions(self, partitions: Collection[tuple]) -> DataFrame:
        """Read the given partitions without listing files in any other partition."""
        return self._scan(
            [
                self._folder(values)
                for values in sorted(set(partitions))
                if self._has_rows(values)
            ]
        )

    def put_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._write(self._conform(df), "overwrite", "dynamic")

    def _folder(self, partition: tuple) -> str:
        return "/".join(
            [
                self.path,
                *(
                    f"{name}={value}"
                    for name, value in zip(self.partition_columns, partition)
                ),
            ]
        )

    def _has_rows(self, partition: tuple) -> bool:
        return any(
            files.names(self.spark, self._folder(partition), files.DATA_FILE_GLOB)
        )


class DailyTable(PartitionedTable):
    """A trip table partitioned by pickup date, so correcting a trip rewrites at most one day."""

    partition_columns = (*MONTH_COLUMNS, "pickup_date")


class MonthlyTable(PartitionedTable):
    """A table partitioned by `year` and `month`, whose months are read and replaced independently."""

    partition_columns = MONTH_COLUMNS

    def months(self) -> list[Month]:
        """List the non-empty month partitions, oldest first."""
        return list_month_partitions(self.spark, self.path, files.DATA_FILE_GLOB)

    def read(self, months: Collection[Month] | None = None) -> DataFrame:
        """Read the given months, or the whole table if `months` is None."""
        if months is None:
            return super().read()
        if self.is_streamed():
            return super().read().where(in_months(months))
        return self.read_partitions(months)

    def put_months(self, df: DataFrame) -> list[Month]:
        """Overwrite the month partitions present in `df` and return those months."""
        _, written_months = self._swap_in(self._conform(df))
        return sorted(written_months)

    def replace_months(self, df: DataFrame, months: Collection[Month]) -> int:
        """Overwrite `months` with `df`, leaving all other partitions unchanged.

        A requested month with no rows in `df` is truncated. A row outside `months` fails the write before
        any data changes. Returns the number of rows written.
        """
        row_count, written_months = self._swap_in(self._conform(df), allowed=months)
        for month in set(months) - written_months:
            self.empty_month(month)
        return row_count

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the table's data and schema.

        Existing partitions stay readable until the new ones are complete. The new schema is published last.
        """
        existing_months = self.months()
        if not existing_months:
            return super().overwrite(df)
        self._store_schema(self.schema())
        row_count, written_months = self._swap_in(df)
        for month in set(existing_months) - written_months:
            self.empty_month(month)
        self._store_schema(df.schema)
        return row_count

    def empty_month(self, month: Month) -> None:
        """Truncate a month partition. This is a no-op if the partition does not exist."""
        self._require_batch_table()
        if self._has_rows(month):
            # An empty partitioned write creates no files, whereas an unpartitioned one would leave an empty file.
            empty_writer = create_literal_df(
                self.spark, [], self.schema()
            ).write.partitionBy(*MONTH_COLUMNS)
            empty_writer.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            ).parquet(self._folder(month))

    def version(self, month: Month) -> str:
        """Return a hash of the month's file paths. It changes on every write because Spark's file names are unique."""
        return hashlib.sha256(
            " ".join(sorted(self.read_partitions([month]).inputFiles())).encode()
        ).hexdigest()

    def _swap_in(
        self, df: DataFrame, allowed: Collection[Month] | None = None
    ) -> tuple[int, set[Month]]:
        """Overwrite the months in `df`, failing if any is not in `allowed`. Returns the row count and months written.

        Spark stages a dynamic partition overwrite and swaps the directories only after every task succeeds.
        As a result, a failed job changes nothing, `df` may be derived from the months it replaces, and
        different months can be written concurrently.
        """
        if allowed is not None and len(allowed) == 1:
            # Only one month is allowed, so there is no need to collect the month from every row.
            validated_df = df.withColumn(
                "month", _assert_in_months(allowed, F.col("month"))
            )
            row_count = self._write_counted(validated_df, "overwrite", "dynamic")
            return row_count, set(allowed if row_count else ())
        month_col = (
            source_year_month()
            if allowed is None
            else _assert_in_months(allowed, source_year_month())
        )
        observation = Observation()
        df = df.observe(
            observation,
            F.count("*").alias("rows"),
            F.collect_set(month_col).alias("months"),
        )
        self._write(df, "overwrite", "dynamic")
        metrics = observation.get
        return metrics["rows"], {
            Month(*divmod(year_month, 100)) for year_month in metrics["months"]
        }
