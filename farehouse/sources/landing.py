"""Landing zone: raw trip files partitioned by month, and lookup tables stored as CSV."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from farehouse.months import MONTH_COLUMNS, Month, with_month
from farehouse.session import enable_concurrent_writers
from farehouse.sources import files, schemas
from farehouse.sources.schemas import STRING
from farehouse.sources.tables import read_file_stream, list_month_partitions

RAW_FILE_GLOB = "*.parquet"

# RFC 4180: embedded quotes are escaped by doubling, and surrounding whitespace is part of the value.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class MissingDelivery(FileNotFoundError):
    """Raised when a month has no raw files because it is not yet published or is invalid."""


class SchemaMismatchError(ValueError):
    """Raised when a source file lacks a required column or has an undeclared column that would be dropped."""


def require_all_columns_read(
    trips_df: DataFrame, read_columns: Sequence[str] = ()
) -> None:
    """Raise `SchemaMismatchError` if any `source_file` has columns missing from the read schema.

    File schemas come from the Parquet footers only. If columns were dropped from `trips_df` after it was read,
    pass the original column names as `read_columns`.
    """
    if paths := [
        unquote(row.source_file)
        for row in trips_df.select("source_file").distinct().collect()
    ]:
        file_columns = (
            trips_df.sparkSession.read.option("mergeSchema", True)
            .parquet(*paths)
            .columns
        )
        if undeclared := sorted(
            {name.lower() for name in file_columns}
            - {name.lower() for name in read_columns or trips_df.columns}
        ):
            raise SchemaMismatchError(
                f"Arriving files have the undeclared columns {undeclared}; add them to the layout."
            )


def add_lineage_columns(df: DataFrame) -> DataFrame:
    """Add the ingestion timestamp and source file path to a batch or streaming file scan."""
    return df.selectExpr(
        "*",
        "current_timestamp() AS ingestion_timestamp",
        "_metadata.file_path AS source_file",
    )


def normalize_schema(raw_df: DataFrame) -> DataFrame:
    """Lowercase column names and cast to the declared types to handle schema drift between monthly files."""
    raw_df = raw_df.toDF(*(name.lower() for name in raw_df.columns))
    source_types = {field.name: field.dataType for field in raw_df.schema}
    mismatched_fields = [
        f
        for f in schemas.RAW_TRIP
        if source_types.get(f.name, f.dataType) != f.dataType
    ]
    return raw_df.withColumns(
        {
            field.name: F.col(field.name).try_cast(field.dataType)
            for field in mismatched_fields
        }
    )


@dataclass(frozen=True)
class LandingZone:
    spark: SparkSession
    root: str

    @property
    def trips_path(self) -> str:
        return f"{self.root}/trips"

    def month_path(self, month: Month) -> str:
        return f"{self.trips_path}/{month.raw_folder}"

    def lookup_path(self, name: str) -> str:
        if name not in schemas.LOOKUPS:
            raise ValueError(
                f"Unknown lookup {name!r}; choose from {sorted(schemas.LOOKUPS)}."
            )
        return f"{self.root}/lookups/{name}.csv"

    def months(self) -> list[Month]:
        """List the months that have raw files, oldest first."""
        return list_month_partitions(self.spark, self.trips_path, RAW_FILE_GLOB)

    def deliver_trips(self, trips_df: DataFrame, supersede: bool = True) -> None:
        """Write trips to the landing zone, partitioned by year and month.

        Overwrites the affected partitions if `supersede` is set, and appends to them otherwise.
        """
        enable_concurrent_writers(trips_df.sparkSession)
        padded_df = trips_df.withColumns(
            {"year": F.lpad("year", 4, "0"), "month": F.lpad("month", 2, "0")}
        )
        writer = padded_df.write.options(
            **files.PARQUET_OPTIONS, partitionOverwriteMode="dynamic"
        )
        writer.mode("overwrite" if supersede else "append").partitionBy(
            *MONTH_COLUMNS
        ).parquet(self.trips_path)

    def read_month(self, month: Month) -> DataFrame:
        """Read one month's files as bronze rows. `year` and `month` come from the partition, not the pickup time."""
        month_dir = self.month_path(month)
        if not any(files.names(self.spark, month_dir, RAW_FILE_GLOB)):
            raise MissingDelivery(f"No raw files for {month} in {month_dir}.")
        raw_df = self.spark.read.options(
            pathGlobFilter=RAW_FILE_GLOB, mergeSchema=True
        ).parquet(month_dir)
        return with_month(normalize_schema(add_lineage_columns(raw_df)), month)

    def read_all(self) -> DataFrame:
        """Read the trip columns of all raw files, plus the `year` and `month` partition columns."""
        reader = self.spark.read.schema(schemas.PARTITIONED_TRIP).option(
            "pathGlobFilter", RAW_FILE_GLOB
        )
        return reader.parquet(self.trips_path)

    def read_stream(
        self,
        file_schema: StructType = schemas.RAW_TRIP,
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream incoming raw files as bronze rows. Columns in `file_schema` that a file lacks are null."""
        schema = schemas.concat_schemas(file_schema, schemas.MONTH)
        return add_lineage_columns(
            read_file_stream(self.spark, self.trips_path, schema, files_per_batch)
        )

    def deliver_lookup(self, name: str, df: DataFrame, quote_all: bool = False) -> None:
        """Write a lookup table as CSV with a header, overwriting the previous version.

        Values are quoted only as needed. `quote_all` quotes every value, so nulls look like empty strings.
        """
        df.write.mode("overwrite").options(**CSV_DIALECT, quoteAll=quote_all).csv(
            self.lookup_path(name)
        )

    def read_lookup(self, name: str, keep_empty_text: bool = False) -> DataFrame:
        """Read a lookup table's declared columns, matching them to the header regardless of order or case.

        A missing column, malformed row or null key fails the job rather than silently dropping a code. Placeholders
        such as `N/A` are kept as strings. Other missing values are null, as is `""` unless `keep_empty_text` is set.
        """
        path = self.lookup_path(name)
        schema = schemas.LOOKUPS[name]
        reader = self.spark.read.options(
            **CSV_DIALECT, multiLine=True, mode="FAILFAST", enforceSchema=False
        )
        if keep_empty_text:
            # Spark reads `""` as null whenever `nullValue` is the empty string.
            reader = reader.option("nullValue", "\0")
        header = [column.lower() for column in reader.csv(path).columns]
        if missing := [column for column in schema.names if column not in header]:
            raise SchemaMismatchError(f"The header of {path} lacks {missing}.")
        fields = [
            schema[column] if column in schema.names else StructField(column, STRING)
            for column in header
        ]
        key, *value_columns = schema.names
        non_null_key = F.coalesce(
            key, F.raise_error(f"A line of {path} has no {key}.")
        ).alias(key)
        return reader.csv(path, schema=StructType(fields)).select(
            non_null_key, *value_columns
        )
