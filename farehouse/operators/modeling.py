"""Star schema transformations: staging, the trip fact table, the dimensions and the daily mart."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.columns import reorder_columns, aliased_exprs, quoted
from farehouse.functions.keys import NATURAL_KEY, trip_id
from farehouse.operators.cleaning import silver_rows
from farehouse.operators.lookups import broadcast_if_small
from farehouse.sources import schemas

# Maps source column names to their warehouse names.
WAREHOUSE_NAMES = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "ratecodeid": "rate_code_id",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}

FACT_NATURAL_KEY = tuple(WAREHOUSE_NAMES.get(name, name) for name in NATURAL_KEY)

# A route is an ordered pair of zones.
ROUTE_COLUMNS = ("pickup_location_id", "dropoff_location_id")

# Range of the date dimension; the end date is exclusive.
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)

# Borough display order for charts, with placeholders last. Unlisted boroughs sort after these.
BOROUGH_ORDER = (
    "Corvane",
    "Eastmarrow",
    "Brindlow",
    "Harrowick",
    "Tessel Isle",
    "Westfield Strip",
    "Unknown",
    "N/A",
)


def staging_columns(silver_columns: Sequence[str]) -> list[str]:
    """Return the staging view's select expressions. Columns added by schema evolution come last."""
    known_columns = schemas.concat_schemas(
        schemas.RAW_TRIP, schemas.TRIP_MEASURES, schemas.ZONE_NAMES, schemas.MONTH
    ).names
    added_columns = [
        name for name in silver_columns if name not in schemas.SILVER.names
    ]
    return [
        f"{quoted(name)} AS {quoted(WAREHOUSE_NAMES.get(name, name))}"
        for name in [*known_columns, *added_columns]
    ]


def to_staging(silver_df: DataFrame) -> DataFrame:
    """Rename silver columns to their warehouse names and drop the key and lineage columns."""
    return silver_df.selectExpr(*staging_columns(silver_df.columns))


def fact_rows(staging_df: DataFrame) -> DataFrame:
    """Build one fact row per staged trip, with a surrogate key and dimension keys instead of zone names."""
    fact_df = (
        staging_df.drop(*schemas.ZONE_NAMES.names)
        .withColumnRenamed("payment_type", "payment_type_id")
        .withColumns(
            {
                "trip_id": trip_id(FACT_NATURAL_KEY),
                "pickup_date": F.to_date("pickup_datetime"),
            }
        )
    )
    return reorder_columns(fact_df, schemas.FACT.names)


def build_fact_from_raw(trips_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Build fact rows from raw trips in a single plan with one shuffle, without writing intermediate layers."""
    return fact_rows(to_staging(silver_rows(trips_df, zones_df)))


def with_holiday_name(dates_df: DataFrame, holidays_df: DataFrame) -> DataFrame:
    """Add the `holiday_name` for each row's `date_day`, or null if there is none."""
    holiday_names_df = broadcast_if_small(holidays_df).selectExpr(
        "holiday_date AS date_day", "holiday_name"
    )
    return dates_df.join(holiday_names_df, "date_day", "left")


def build_date_dimension(
    holidays_df: DataFrame, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build one row per day in [`start`, `end`). A date is a holiday only if its holiday name is not null."""
    offsets_df = holidays_df.sparkSession.range(0, (end - start).days, numPartitions=1)
    dates_df = offsets_df.selectExpr(
        f"date_add(DATE '{start.isoformat()}', CAST(id AS INT)) AS date_day"
    )
    return with_holiday_name(dates_df, holidays_df).selectExpr(
        "date_day",
        "year(date_day) AS year",
        "month(date_day) AS month",
        "day(date_day) AS day",
        "dayofweek(date_day) AS day_of_week",
        "date_format(date_day, 'EEEE') AS day_name",
        "date_format(date_day, 'MMMM') AS month_name",
        "weekday(date_day) >= 5 AS is_weekend",
        "holiday_name IS NOT NULL AS is_holiday",
        "holiday_name",
        "year(date_day) * 100 + month(date_day) AS year_month",
        "date_format(date_day, 'MMMM yyyy') AS year_month_label",
    )


def build_location_dimension(
    zones_df: DataFrame, borough_order: Sequence[str] = BOROUGH_ORDER
) -> DataFrame:
    """Build one row per zone with its borough's sort order. Borough names must match exactly."""
    position = F.array_position(F.lit(list(borough_order)), F.col("borough"))
    sort_order = F.coalesce(F.nullifzero(position), F.lit(len(borough_order) + 1)).cast(
        "int"
    )
    return zones_df.withColumnRenamed("locationid", "location_id").withColumn(
        "borough_sort_order", sort_order
    )


def compute_daily_metrics(
    trips_df: DataFrame, date_column: Column | str = "pickup_date"
) -> DataFrame:
    """Aggregate trip count, revenue and averages per day. Accepts fact or silver rows, batch or streaming."""
    return trips_df.groupBy(date_column).agg(
        *aliased_exprs(
            trip_count="count(*)",
            total_revenue="sum(total_amount)",
            avg_fare="avg(fare_amount)",
            avg_trip_distance="avg(trip_distance)",
            avg_trip_duration_minutes="avg(trip_duration_minutes)",
        )
    )
