"""Lakehouse jobs run against an extract. Each builds a temporary lakehouse and returns the resulting data.

Use them to test a load or a change on real data without affecting production.
"""

from __future__ import annotations

import time
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.months import (
    MONTH_COLUMNS,
    Month,
    in_months,
    collect_distinct_months,
    resolve_requests,
)
from farehouse.operators.cleaning import silver_rows
from farehouse.operators.dedupe import drop_lineage_columns
from farehouse.operators.modeling import build_fact_from_raw
from farehouse.operators.rules import ID_RANGE_RULES
from farehouse.operators.totals import select_monthly_measures, totals_by_month
from farehouse.plans import catalog, gold, monthly, quality, reprocess, silver
from farehouse.plans.bronze import land_month
from farehouse.plans.lakehouse import Lakehouse
from farehouse.plans.run_log import SUCCESS, Run, log_runs
from farehouse.plans.trials import (
    create_lake_with_bronze,
    create_lake_with_raw_files,
    create_lake_with_fact,
    create_lake_with_silver,
    create_lake_with_star_schema,
    trial_schema,
)
from farehouse.session import run_concurrently
from farehouse.sources import schemas
from farehouse.sources.extract import Extract, as_source_month
from farehouse.sources.scratch import materialize

SAMPLE_BACKFILL_MONTH = Month(2025, 8)

_RUN_TIMING_COLUMNS = ("run_date", "processing_time_seconds")


def _merge_delivery_into_silver(
    lake: Lakehouse, extract: Extract, name: str
) -> list[Month]:
    """Overwrite the silver months covered by the named batch and return those months."""
    batch_df = extract.bronze_rows(name)
    months = collect_distinct_months(batch_df)
    lake.silver.replace_months(silver_rows(batch_df, extract.zones()), months)
    return months


def _count_table_rows(
    tables: dict[str, DataFrame], name_column: str, count_column: str
) -> DataFrame:
    count_dfs = (
        df.agg(F.lit(name).alias(name_column), F.count("*").alias(count_column))
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, count_dfs)


# Bronze, silver and quarantine


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every month, re-ingest the latest, and return bronze with each row's source folder."""
    lake = create_lake_with_raw_files(Extract(spark, data_dir))
    months = lake.landing.months()
    run_concurrently(spark, *(partial(land_month, lake, *month) for month in months))
    for latest_month in months[-1:]:
        land_month(lake, *latest_month)
    source_folder = F.substring_index(F.substring_index("source_file", "/", -3), "/", 2)
    return drop_lineage_columns(
        lake.bronze.read().withColumn("source_folder", source_folder)
    )


def silver_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every month and return silver: valid trips with their key, derived measures and zone names."""
    lake = create_lake_with_bronze(Extract(spark, data_dir))
    run_concurrently(
        spark,
        *(partial(silver.clean_month, lake, *month) for month in lake.bronze.months()),
    )
    return drop_lineage_columns(lake.silver.read())


def quarantine_invalid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table for all months: each distinct invalid row with all its failure reasons."""
    extract = Extract(spark, data_dir)
    lake = Lakehouse.in_scratch(spark)
    batch_df = extract.bronze_rows()
    silver.replace_quarantine(
        lake, batch_df, collect_distinct_months(batch_df), extract.zones()
    )
    return drop_lineage_columns(lake.quarantine.read())


def silver_merge_reissue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the original batch, then the reissued batch, and return silver."""
    extract = Extract(spark, data_dir)
    lake = Lakehouse.in_scratch(spark)
    for name in ("raw_trips", "reissued_trips"):
        batch_df = extract.bronze_rows(name)
        silver.merge_delivery(
            lake, batch_df, collect_distinct_months(batch_df), extract.zones()
        )
    return drop_lineage_columns(lake.silver.read())


def silver_rule_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly silver change counts after switching from the previous validation rules to the current ones."""
    lake = create_lake_with_bronze(Extract(spark, data_dir))
    silver.clean_months(lake, lake.bronze.months(), ID_RANGE_RULES)
    return as_source_month(reprocess.apply_rules(lake))


def silver_zone_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the revised zone lookup and return the trip keys inserted, deleted or updated in silver."""
    extract = Extract(spark, data_dir)
    lake = create_lake_with_bronze(extract)
    silver.clean_months(lake, lake.bronze.months())
    return reprocess.apply_zone_lookup(lake, extract.table("zone_lookup_revised"))


# Gold


def gold_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process raw trips through bronze, silver and gold, and return daily trip counts, revenue and averages."""
    extract = Extract(spark, data_dir)
    lake = create_lake_with_bronze(extract)
    silver.clean_months(lake, lake.bronze.months())
    gold.build_silver_daily_metrics(lake)
    return lake.silver_daily_metrics.read()


def staging_trips_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view over a persisted silver table."""
    return gold.create_staging_view(create_lake_with_silver(Extract(spark, data_dir)))


def fact_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after a full refresh from staging."""
    lake = create_lake_with_silver(Extract(spark, data_dir))
    gold.load_fact(lake, full_refresh=True)
    return lake.fact.read()


def fact_incremental_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after explicitly reloading each reissued month, newest first."""
    extract = Extract(spark, data_dir)
    lake = create_lake_with_fact(extract)
    for month in reversed(_merge_delivery_into_silver(lake, extract, "reissued_trips")):
        gold.load_fact(lake, *month)
    return lake.fact.read()


def fact_load_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the fact table with the reissued months, run the missing-month load twice, and return monthly totals."""
    extract = Extract(spark, data_dir)
    lake = create_lake_with_silver(extract)
    lake.fact.overwrite(
        build_fact_from_raw(extract.trips("reissued_trips"), extract.zones())
    )
    missing_months = gold.missing_fact_months(lake)
    for _ in range(2):
        gold.load_fact(lake)
    totals_df = totals_by_month(
        select_monthly_measures(
            lake.fact.read(), fact_rows="1", fact_revenue="total_amount"
        )
    )
    return as_source_month(
        totals_df.withColumn("newly_loaded", in_months(missing_months))
    )


def fact_upsert_by_trip_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after upserting the reissued trips by trip ID."""
    extract = Extract(spark, data_dir)
    lake = create_lake_with_fact(extract)
    gold.upsert_trips(
        lake, build_fact_from_raw(extract.trips("reissued_trips"), extract.zones())
    )
    return lake.fact.read()


def fact_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after loading months with new columns, which are null for existing rows."""
    extract = Extract(spark, data_dir)
    lake = create_lake_with_fact(extract)
    gold.load_fact_months(
        lake, _merge_delivery_into_silver(lake, extract, "extended_trips")
    )
    return lake.fact.read()


def daily_metrics_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the reissued months into the fact table and return the fully rebuilt daily mart."""
    extract = Extract(spark, data_dir)
    lake = create_lake_with_fact(extract)
    gold.build_daily_mart(lake)
    gold.load_fact_months(
        lake, _merge_delivery_into_silver(lake, extract, "reissued_trips")
    )
    gold.build_daily_mart(lake)
    return lake.daily_mart.read()


def daily_metrics_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same mart as `daily_metrics_mart_refresh`, refreshing only the reissued months."""
    extract = Extract(spark, data_dir)
    lake = create_lake_with_fact(extract)
    gold.build_daily_mart(lake)
    reissued_months = _merge_delivery_into_silver(lake, extract, "reissued_trips")
    gold.load_fact_months(lake, reissued_months)
    gold.refresh_daily_mart(lake, reissued_months)
    return lake.daily_mart.read()


def dim_date_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the date dimension."""
    lake = Lakehouse.in_scratch(spark)
    lake.holidays.overwrite(Extract(spark, data_dir).holidays())
    gold.build_dim_date(lake)
    return lake.dim_date.read()


def dim_location_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the location dimension from a fully quoted zone lookup CSV."""
    lake = Lakehouse.in_scratch(spark)
    lake.landing.deliver_lookup(
        "zone_lookup", Extract(spark, data_dir).zones(), quote_all=True
    )
    gold.build_dim_location(lake)
    return lake.dim_location.read()


def seed_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payment type and holiday seed CSVs twice and return the union of both tables."""
    extract = Extract(spark, data_dir)
    lake = Lakehouse.in_scratch(spark)
    for name in ("payment_types", "holiday_dates"):
        lake.landing.deliver_lookup(name, extract.table(name))
    for _ in range(2):
        gold.load_seeds(lake)
    payment_types_df = lake.dim_payment_type.read().selectExpr(
        "'payment_types'", "payment_type_id", "NULL", "payment_type_description"
    )
    holidays_df = lake.holidays.read().selectExpr(
        "'holiday_dates'", "NULL", "holiday_date", "holiday_name"
    )
    return payment_types_df.union(holidays_df).toDF(
        "seed_name", "payment_type_id", "holiday_date", "description"
    )


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's materialization and row count after an initial build and an incremental build."""
    lake = create_lake_with_silver(Extract(spark, data_dir), *schemas.LOOKUPS)
    for _ in range(2):
        gold.build_star(lake)
    models = {
        gold.STAGING_VIEW: gold.create_staging_view(lake),
        **{name: table.read() for name, table in lake.models.items()},
    }
    counts_df = _count_table_rows(models, "model_name", "row_count")
    counts_df = counts_df.select(
        "model_name", F.col("model_name").alias("materialization"), "row_count"
    )
    return counts_df.replace(gold.MATERIALIZATIONS, subset=["materialization"])


# Data quality checks


def star_schema_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten data quality tests on a newly built star schema and return the results."""
    return quality.run_star_tests(
        create_lake_with_star_schema(Extract(spark, data_dir))
    )


def star_schema_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip IDs and codes that fail data quality tests, for troubleshooting a failed run."""
    return quality.get_star_test_failures(
        create_lake_with_star_schema(Extract(spark, data_dir))
    )


def month_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconciliation report for a lakehouse whose reissued months are loaded only into bronze."""
    extract = Extract(spark, data_dir)
    lake = Lakehouse.in_scratch(spark)
    monthly.load_history(lake, extract.bronze_rows(), extract.zones())
    reissued_df = extract.bronze_rows("reissued_trips")
    lake.bronze.replace_months(reissued_df, collect_distinct_months(reissued_df))
    return quality.reconcile(lake)


# Operations


def monthly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline for each month, oldest first, and return the run log without run IDs or timings."""
    lake = create_lake_with_raw_files(Extract(spark, data_dir), *schemas.LOOKUPS)
    for month in lake.landing.months():
        monthly.run_month(lake, *month)
    return lake.run_log.read().drop("run_id", *_RUN_TIMING_COLUMNS)


def resolve_run_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run request to its target month and raw folder."""
    resolved_df = resolve_requests(Extract(spark, data_dir).table("run_requests"))
    return as_source_month(
        resolved_df.select("run_id", *MONTH_COLUMNS, "is_explicit", "raw_folder")
    )


def requested_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all run requests on an empty lakehouse and return load status and counts per requested month."""
    extract = Extract(spark, data_dir)
    lake = create_lake_with_raw_files(extract, "zone_lookup")
    requests_df = extract.table("run_requests")
    monthly.process_run_requests(lake, requests_df)
    totals_df = totals_by_month(
        select_monthly_measures(resolve_requests(requests_df), request_count="1"),
        select_monthly_measures(lake.bronze.read(), bronze_rows="1"),
        select_monthly_measures(lake.fact.read(), fact_rows="1"),
    )
    return as_source_month(
        totals_df.selectExpr(
            *MONTH_COLUMNS,
            "request_count",
            "bronze_rows > 0 AS loaded",
            "bronze_rows",
            "fact_rows",
        )
    )


def run_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one row per bulk-loaded month to the existing run log and return it without timing columns."""
    extract = Extract(spark, data_dir)
    lake = Lakehouse.in_scratch(spark)
    lake.run_log.append(extract.table("run_history"))
    start_time = time.monotonic()
    months = monthly.load_history(lake, extract.bronze_rows(), extract.zones())
    elapsed_seconds = time.monotonic() - start_time
    log_runs(
        lake,
        [Run(f"load-{month}", month, SUCCESS, elapsed_seconds) for month in months],
    )
    return lake.run_log.read().drop(*_RUN_TIMING_COLUMNS)


def delete_month(
    spark: SparkSession, data_dir: str, month: Month = SAMPLE_BACKFILL_MONTH
) -> DataFrame:
    """Return row counts per layer and month before and after deleting the same month twice."""
    lake = create_lake_with_raw_files(Extract(spark, data_dir), "zone_lookup")
    months = lake.landing.months()
    run_concurrently(
        spark, *(partial(land_month, lake, *source_month) for source_month in months)
    )
    silver.clean_months(lake, months)
    gold.load_fact(lake)

    def count_rows_by_layer(count_column: str) -> DataFrame:
        layers = {
            "raw": lake.landing.read_all(),
            **{name: table.read() for name, table in lake.layers.items()},
        }
        counts_df = totals_by_month(
            *(select_monthly_measures(df, **{name: "1"}) for name, df in layers.items())
        )
        return counts_df.unpivot(
            list(MONTH_COLUMNS), list(layers), "layer_name", count_column
        )

    before_df = materialize(count_rows_by_layer("rows_before"), "counts")
    for _ in range(2):
        monthly.remove_month(lake, *month)
    return as_source_month(
        before_df.join(
            count_rows_by_layer("rows_after"), ["layer_name", *MONTH_COLUMNS]
        )
    )


def catalog_register_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog table row counts after registration, and again after loading a new month and refreshing."""
    extract = Extract(spark, data_dir)
    lake = Lakehouse.in_scratch(spark)
    trips_df = extract.bronze_rows()

    def load_months(months: list[Month]) -> None:
        lake.bronze.replace_months(trips_df.where(in_months(months)), months)
        silver.merge_delivery(lake, lake.bronze.read(months), months, extract.zones())

    def count_catalog_rows(schema: str, count_column: str) -> DataFrame:
        tables = {
            name: spark.table(f"{schema}.{name}")
            for name in catalog.get_catalog_tables(lake)
        }
        return materialize(
            _count_table_rows(tables, "table_name", count_column), "counts"
        )

    source_months = collect_distinct_months(trips_df)
    load_months(source_months[:-1])
    with trial_schema(spark) as schema:
        for _ in range(2):
            catalog.register_tables(lake, schema)
        registered_counts_df = count_catalog_rows(schema, "rows_registered")
        load_months(source_months[-1:])
        catalog.refresh_tables(lake, schema)
        return registered_counts_df.join(
            count_catalog_rows(schema, "rows_refreshed"), "table_name"
        )
