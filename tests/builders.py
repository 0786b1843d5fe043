"""Test data builders for small trip datasets, lookups, lakes and extracts. All values are synthetic."""

from __future__ import annotations

import csv
import shutil
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from farehouse.months import Month
from farehouse.plans.lakehouse import Lakehouse
from farehouse.sources import schemas
from farehouse.sources.extract import SOURCE_SCHEMAS
from farehouse.sources.landing import LandingZone
from farehouse.sources.literals import create_literal_df

Trip = dict[str, Any]

AUGUST = Month(2025, 8)
JANUARY = Month(2026, 1)
FEBRUARY = Month(2026, 2)

ZONES = [
    (1, "Corvane", "Old Quay", "Inner"),
    (2, "Eastmarrow", ' The "Mill", North ', "Outer"),
    (3, None, "Saltmarsh", None),
    (264, "Unknown", "N/A", "N/A"),
]
LOOKUPS = {
    "zone_lookup": ZONES,
    "payment_types": [(1, "Card"), (2, "Notes, coins")],
    "holiday_dates": [(date(2026, 1, 1), "New Year"), (date(2026, 1, 2), None)],
}


def make_trip(
    month: Month = JANUARY,
    day: int = 5,
    pickup: datetime | None = None,
    minutes: float = 10,
    **overrides: Any,
) -> Trip:
    """Build a raw trip record for the source month `month`. The defaults produce a valid trip."""
    pickup = pickup or datetime(*month, day, 7, 3)
    defaults = {
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + timedelta(minutes=minutes),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "ratecodeid": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
    }
    return {
        **dict.fromkeys(schemas.RAW_TRIP.names, 0.0),
        **defaults,
        **month._asdict(),
        **overrides,
    }


def make_trips_with_fares(month: Month, *amounts: float) -> list[Trip]:
    """Build one trip per amount, identifiable by its fare. Negative fares produce invalid trips."""
    return [make_trip(month, fare_amount=amount) for amount in amounts]


def create_trips_df(spark: SparkSession, trips: Sequence[Trip]) -> DataFrame:
    rows = ([row[name] for name in schemas.PARTITIONED_TRIP.names] for row in trips)
    return create_literal_df(spark, rows, schemas.PARTITIONED_TRIP)


def write_raw_file(
    landing: LandingZone,
    month: Month,
    trips: Sequence[Trip],
    file: str = "trips",
    **new_columns: list,
) -> None:
    """Write a raw Parquet file to a month's landing directory, overwriting any file with the same name."""
    table = pa.Table.from_pylist(trips, to_arrow_schema(schemas.RAW_TRIP))
    for name, values in new_columns.items():
        table = table.append_column(name, pa.array(values))
    folder = Path(landing.month_path(month))
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, folder / f"{file}.parquet")


def create_empty_lake(spark: SparkSession, root: Path) -> Lakehouse:
    lake = Lakehouse(spark, str(root))
    for name, rows in LOOKUPS.items():
        path = Path(lake.landing.lookup_path(name))
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows([schemas.LOOKUPS[name].names, *rows])
    return lake


def list_data_files(path: str) -> set[Path]:
    """List the Parquet files under `path`. Spark's file names are unique per write, so this can detect rewrites."""
    return set(Path(path).rglob("*.parquet"))


def write_extract(
    folder: Path,
    base_dir: str,
    trips: Mapping[str, Sequence[Trip]],
    keep_trips: bool = True,
) -> str:
    """Copy the extract in `base_dir` and add `trips` to its tables, replacing their rows if `keep_trips` is False."""
    for name in SOURCE_SCHEMAS.keys() - trips.keys():
        shutil.copyfile(Path(base_dir, f"{name}.parquet"), folder / f"{name}.parquet")
    for name, rows in trips.items():
        base_table = pq.read_table(Path(base_dir, f"{name}.parquet"))
        new_rows = [
            {**row, "source_year": row["year"], "source_month": row["month"]}
            for row in rows
        ]
        new_table = pa.Table.from_pylist(new_rows, base_table.schema)
        pq.write_table(
            pa.concat_tables([base_table, new_table]) if keep_trips else new_table,
            folder / f"{name}.parquet",
        )
    return str(folder)
