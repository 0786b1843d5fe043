"""Reader for extracts: directories with one Parquet table per source, where trip tables span multiple months."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farehouse.sources import schemas
from farehouse.sources.landing import add_lineage_columns

# Sources with a fixed schema. For all others, the schema is inferred and merged from their files.
SOURCE_SCHEMAS = {
    "raw_trips": schemas.TRIP_WITH_SOURCE_MONTH,
    "reissued_trips": schemas.TRIP_WITH_SOURCE_MONTH,
    **schemas.LOOKUPS,
    "zone_lookup_revised": schemas.ZONE_LOOKUP,
    "run_requests": schemas.RUN_REQUESTS,
    "run_history": schemas.RUN_LOG,
}


def from_source_month(df: DataFrame) -> DataFrame:
    """Rename `source_year` and `source_month` to the lake's partition columns."""
    return df.withColumnsRenamed(
        dict(zip(schemas.SOURCE_MONTH.names, schemas.MONTH.names))
    )


def as_source_month(df: DataFrame) -> DataFrame:
    """Rename the lake's partition columns to `source_year` and `source_month` for reporting."""
    return df.withColumnsRenamed(
        dict(zip(schemas.MONTH.names, schemas.SOURCE_MONTH.names))
    )


@dataclass(frozen=True)
class Extract:
    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read `<folder>/<name>.parquet`, which may be a single file or a directory."""
        schema = SOURCE_SCHEMAS.get(name)
        reader = (
            self.spark.read.schema(schema)
            if schema
            else self.spark.read.option("mergeSchema", True)
        )
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def trips(self, name: str = "raw_trips") -> DataFrame:
        """Read a trip table, renaming its source month columns to `year` and `month`."""
        return from_source_month(self.table(name))

    def bronze_rows(self, name: str = "raw_trips") -> DataFrame:
        """Read a trip table as bronze rows, including lineage columns."""
        return from_source_month(add_lineage_columns(self.table(name)))

    def zones(self) -> DataFrame:
        return self.table("zone_lookup")

    def payment_types(self) -> DataFrame:
        return self.table("payment_types")

    def holidays(self) -> DataFrame:
        return self.table("holiday_dates")
