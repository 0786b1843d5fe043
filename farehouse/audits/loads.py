"""Audits for load completeness and pipeline run health."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.clock import explode_days_of_month
from farehouse.functions.columns import aliased_exprs
from farehouse.months import Month
from farehouse.operators.modeling import with_holiday_name
from farehouse.plans.run_log import SUCCESS
from farehouse.sources import schemas
from farehouse.sources.literals import create_literal_df


def daily_volume(
    fact: DataFrame,
    months: Collection[Month],
    holidays: DataFrame,
    tolerance: float = 0.25,
) -> DataFrame:
    """Classify each day in `months` by comparing its trip count with the median for that weekday.

    The status is `missing`, `low`, `high` or `normal`. The holiday name is included to help explain anomalies.
    """
    days = create_literal_df(fact.sparkSession, months, schemas.MONTH).select(
        explode_days_of_month().alias("date_day")
    )
    daily_counts = fact.groupBy(F.col("pickup_date").alias("date_day")).count()
    trip_count = F.col("trip_count")
    weekday_median = F.col("weekday_median")
    status = (
        F.when(trip_count == 0, "missing")
        .when(trip_count < (1 - tolerance) * weekday_median, "low")
        .when(trip_count > (1 + tolerance) * weekday_median, "high")
        .otherwise("normal")
    )
    classified_days = (
        days.join(daily_counts, "date_day", "left")
        .selectExpr("date_day", "coalesce(count, 0) AS trip_count")
        .withColumn(
            "weekday_median",
            F.median(trip_count).over(Window.partitionBy(F.dayofweek("date_day"))),
        )
        .withColumn("volume_status", status)
    )
    return with_holiday_name(classified_days, holidays)


def run_health(run_log: DataFrame) -> DataFrame:
    """Summarize runs per month: run and success counts, duration, row count mismatches and rerun consistency.

    A retry may log a run twice, so only its latest entry is used. Ties go to the greatest remaining column values.
    """
    entry = F.struct(*(name for name in schemas.RUN_LOG.names if name != "run_id"))
    runs = run_log.groupBy("run_id").agg(F.max(entry).alias("entry")).select("entry.*")
    runs = runs.withColumns(
        {
            "ok": F.col("run_status") == SUCCESS,
            "counts": F.struct(*schemas.RUN_COUNTS.names),
        }
    )
    return runs.groupBy(*schemas.SOURCE_MONTH.names).agg(
        *aliased_exprs(
            run_count="count(*)",
            success_count="count_if(ok)",
            last_success_at="max(run_date) FILTER (WHERE ok)",
            avg_seconds="avg(processing_time_seconds)",
            unbalanced_runs="""count_if(
                records_ingested <> records_processed + records_quarantined
                OR records_loaded <> records_processed)""",
            counts_stable="min(counts) FILTER (WHERE ok) = max(counts) FILTER (WHERE ok)",
        )
    )
