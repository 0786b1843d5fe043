"""Billing reconciliation and fare outlier checks for valid trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.columns import aliased_exprs
from farehouse.functions.numbers import whole_cents
from farehouse.months import MONTH_COLUMNS
from farehouse.operators.lookups import broadcast_if_small
from farehouse.operators.modeling import ROUTE_COLUMNS
from farehouse.operators.ranking import compute_lower_medians

# Charge columns that should sum to `total_amount`.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)


def billing_discrepancies(silver: DataFrame) -> DataFrame:
    """Reconcile billed totals with itemized charges, returning mismatch counts and cents per month and vendor."""
    itemized_cents = sum(
        F.coalesce(whole_cents(charge), F.lit(0)) for charge in CHARGES
    )
    differences = silver.select(
        *MONTH_COLUMNS,
        "vendorid",
        (whole_cents("total_amount") - itemized_cents).alias("gap"),
    )
    return differences.groupBy(*MONTH_COLUMNS, "vendorid").agg(
        *aliased_exprs(
            trip_count="count(*)",
            missing_total_trips="count_if(gap IS NULL)",
            mismatched_trips="count_if(gap <> 0)",
            net_gap_cents="coalesce(sum(gap), 0)",
            absolute_gap_cents="coalesce(sum(abs(gap)), 0)",
        )
    )


def fare_per_mile_outliers(
    fact: DataFrame, factor: float = 3, min_route_trips: int = 5
) -> DataFrame:
    """Return trips whose fare per mile exceeds `factor` times their route's exact lower median.

    Routes with fewer than `min_route_trips` trips have no baseline and are excluded. `fact` is scanned multiple times.
    """
    route_medians = compute_lower_medians(fact, ROUTE_COLUMNS, "fare_per_mile").where(
        F.col("size") >= min_route_trips
    )
    return (
        fact.join(broadcast_if_small(route_medians), list(ROUTE_COLUMNS))
        .where(F.col("fare_per_mile") > factor * F.col("median"))
        .selectExpr(
            "trip_id",
            *ROUTE_COLUMNS,
            "fare_per_mile",
            "median AS route_median",
            "size AS route_trips",
        )
    )
