"""Gold layer: the star schema and daily metrics, built from silver."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.months import (
    MONTH_COLUMNS,
    Month,
    in_months,
    collect_distinct_months,
    with_month_of,
)
from farehouse.operators import modeling
from farehouse.plans.lakehouse import Lakehouse
from farehouse.plans.upsert import DuplicateKeyPolicy, upsert
from farehouse.session import run_concurrently

log = logging.getLogger(__name__)

STAGING_VIEW = "staging_trips"
PREVIEW_DAYS = 31

# Materialization strategy for each star schema model.
MATERIALIZATIONS = {
    STAGING_VIEW: "view",
    "fact_trips": "incremental",
    "dim_date": "table",
    "dim_location": "table",
    "dim_payment_type": "seed",
    "daily_trip_metrics": "table",
}


def build_star(
    lake: Lakehouse,
    year: int | None = None,
    month: int | None = None,
    full_refresh: bool = False,
) -> None:
    """Build all models in dependency order. The fact table uses `load_fact`; the rest are fully rebuilt."""

    def build_trip_models() -> None:
        load_fact(lake, year, month, full_refresh)
        build_daily_mart(lake)

    run_concurrently(lake.spark, build_trip_models, lambda: build_dimensions(lake))


def refresh_star(lake: Lakehouse, months: Collection[Month]) -> None:
    """Incrementally refresh the fact table and daily mart for `months`, and rebuild the dimensions."""

    def refresh_trip_models() -> None:
        load_fact_months(lake, months)
        refresh_daily_mart(lake, months)

    run_concurrently(lake.spark, refresh_trip_models, lambda: build_dimensions(lake))


def create_staging_view(lake: Lakehouse, name: str = STAGING_VIEW) -> DataFrame:
    """Create and return a temp view of silver with warehouse column names. No data is materialized."""
    modeling.to_staging(lake.silver.read()).createOrReplaceTempView(name)
    return lake.spark.table(name)


def load_fact(
    lake: Lakehouse,
    year: int | None = None,
    month: int | None = None,
    full_refresh: bool = False,
) -> int:
    """Load the fact table from silver and return the number of rows written.

    An initial build or full refresh loads everything. Otherwise, if both `year` and `month` are given, that
    month is loaded regardless of its age or whether it already exists. If not, only missing months are loaded.
    """
    if full_refresh or not lake.fact.exists():
        rows_written = lake.fact.overwrite(
            modeling.fact_rows(create_staging_view(lake))
        )
        log.info("Built the fact from %d trips.", rows_written)
        return rows_written
    return load_fact_months(
        lake, [Month(year, month)] if year and month else missing_fact_months(lake)
    )


def missing_fact_months(lake: Lakehouse) -> list[Month]:
    """Return the months in silver that have no fact rows, including historical gaps."""
    return sorted(set(lake.silver.months()) - set(lake.fact.months()))


def load_fact_months(lake: Lakehouse, months: Collection[Month]) -> int:
    """Overwrite the fact partitions for `months` from staging. New columns are appended to the table schema."""
    if not months:
        return 0
    staging_df = modeling.to_staging(lake.silver.read(months))
    rows_written = lake.fact.replace_months(modeling.fact_rows(staging_df), months)
    log.info(
        "Loaded %d trips of %s into the fact.",
        rows_written,
        ", ".join(map(str, months)),
    )
    return rows_written


def upsert_trips(
    lake: Lakehouse,
    corrections_df: DataFrame,
    on_duplicate: DuplicateKeyPolicy = "keep_least",
) -> None:
    """Upsert corrected fact rows by `trip_id`, for corrections that do not cover a whole month."""
    upsert(lake.fact, corrections_df, ["trip_id"], on_duplicate)


def build_dimensions(lake: Lakehouse) -> None:
    """Rebuild the three dimensions from the lookup files in the landing zone."""

    def build_seeded_dimensions() -> None:
        load_seeds(lake)
        build_dim_date(lake)

    run_concurrently(
        lake.spark, build_seeded_dimensions, lambda: build_dim_location(lake)
    )


def load_seeds(lake: Lakehouse) -> None:
    """Overwrite the payment type and holiday tables from their CSV files."""
    run_concurrently(
        lake.spark,
        lambda: lake.dim_payment_type.overwrite(
            lake.landing.read_lookup("payment_types")
        ),
        lambda: lake.holidays.overwrite(lake.landing.read_lookup("holiday_dates")),
    )


def build_dim_date(lake: Lakehouse) -> int:
    """Rebuild the date dimension using the holiday table."""
    return lake.dim_date.overwrite(modeling.build_date_dimension(lake.holidays.read()))


def build_dim_location(lake: Lakehouse) -> int:
    """Rebuild the location dimension from the zone lookup CSV file."""
    zones_df = lake.landing.read_lookup("zone_lookup")
    return lake.dim_location.overwrite(
        modeling.build_location_dimension(zones_df, lake.borough_order)
    )


def build_daily_mart(lake: Lakehouse) -> int:
    """Rebuild the daily mart from the full fact table, updating changed days and removing days with no trips."""
    return lake.daily_mart.overwrite(modeling.compute_daily_metrics(lake.fact.read()))


def refresh_daily_mart(lake: Lakehouse, changed_months: Collection[Month]) -> int:
    """Incrementally refresh the daily mart for `changed_months`, with the same result as `build_daily_mart`.

    Months missing from the mart are also computed, and months no longer in the fact table are dropped.
    """
    if not lake.daily_mart.exists():
        return build_daily_mart(lake)
    fact_months = set(lake.fact.months())
    mart_df = with_month_of(lake.daily_mart.read(), "pickup_date")
    unchanged_months = fact_months.intersection(
        collect_distinct_months(mart_df)
    ).difference(changed_months)
    unchanged_df = mart_df.where(in_months(unchanged_months)).drop(*MONTH_COLUMNS)
    recomputed_df = modeling.compute_daily_metrics(
        lake.fact.read(fact_months - unchanged_months)
    )
    return lake.daily_mart.overwrite(unchanged_df.unionByName(recomputed_df))


def build_silver_daily_metrics(lake: Lakehouse) -> int:
    """Rebuild the daily metrics directly from silver, for lakehouses that have no star schema yet.

    Prints the first days as a sanity check and returns the number of days written.
    """
    trip_date = F.to_date("tpep_pickup_datetime").alias("trip_date")
    days_written = lake.silver_daily_metrics.overwrite(
        modeling.compute_daily_metrics(lake.silver.read(), trip_date)
    )
    lake.silver_daily_metrics.read().orderBy("trip_date").show(
        PREVIEW_DAYS, truncate=False
    )
    log.info("Wrote the metrics of %d days.", days_written)
    return days_written
