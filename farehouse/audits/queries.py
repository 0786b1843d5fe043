"""Audit queries that run against an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.audits import billing, deliveries, loads, rejections
from farehouse.months import in_months, collect_distinct_months
from farehouse.operators.cleaning import silver_rows
from farehouse.operators.modeling import ROUTE_COLUMNS, build_fact_from_raw
from farehouse.sources.extract import Extract, as_source_month
from farehouse.sources.scratch import materialize


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of each monthly delivery."""
    return as_source_month(deliveries.column_profile(Extract(spark, data_dir).trips()))


def orphan_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report location and payment codes in the raw trips that are missing from the lookup tables."""
    extract = Extract(spark, data_dir)
    return deliveries.orphan_codes(
        extract.trips(), extract.zones(), extract.payment_types()
    )


def repeated_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate trips, distinguishing exact duplicates from conflicting versions."""
    extract = Extract(spark, data_dir)
    return deliveries.find_duplicate_trips(extract.trips(), extract.zones())


def reissue_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the inserts, updates and deletes that the reissued months would apply to silver."""
    extract = Extract(spark, data_dir)
    reissued = extract.trips("reissued_trips")
    superseded = extract.trips().where(in_months(collect_distinct_months(reissued)))
    return as_source_month(
        deliveries.reissue_changes(superseded, reissued, extract.zones())
    )


def quarantine_reason_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quarantined trip counts and amounts by month and validation rule."""
    extract = Extract(spark, data_dir)
    return as_source_month(rejections.rule_failures(extract.trips(), extract.zones()))


def boundary_trip_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count otherwise valid trips delivered in another month's file, and how many are missing from silver."""
    extract = Extract(spark, data_dir)
    return rejections.find_out_of_month_trips(extract.trips(), extract.zones())


def refund_adjusted_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much daily revenue is overstated because refunds are quarantined."""
    extract = Extract(spark, data_dir)
    return rejections.refund_adjusted_revenue(extract.trips(), extract.zones())


def fare_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile billed totals against the sum of their charges, per vendor and month."""
    extract = Extract(spark, data_dir)
    return as_source_month(
        billing.billing_discrepancies(silver_rows(extract.trips(), extract.zones()))
    )


def fare_per_mile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid trips with an unusually high fare per mile for their route."""
    extract = Extract(spark, data_dir)
    fares = build_fact_from_raw(extract.trips(), extract.zones()).select(
        "trip_id", *ROUTE_COLUMNS, "fare_per_mile"
    )
    return billing.fare_per_mile_outliers(materialize(fares, "fares"))


def daily_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with missing or anomalous volume, using the latest delivery of each month."""
    extract = Extract(spark, data_dir)
    reissued = extract.trips("reissued_trips")
    latest = (
        extract.trips()
        .where(~in_months(collect_distinct_months(reissued)))
        .unionByName(reissued)
    )
    return loads.daily_volume(
        build_fact_from_raw(latest, extract.zones()),
        collect_distinct_months(latest),
        extract.holidays(),
    )


def run_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load health per month from the run history."""
    return loads.run_health(Extract(spark, data_dir).table("run_history"))
