"""Audits of rows rejected by validation and their impact on reported metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.clock import source_year_month, year_month
from farehouse.functions.columns import aliased_exprs
from farehouse.functions.keys import NATURAL_KEY
from farehouse.months import MONTH_COLUMNS
from farehouse.operators import cleaning
from farehouse.operators.dedupe import drop_repeats, drop_lineage_columns
from farehouse.operators.lookups import broadcast_if_small
from farehouse.operators.rules import (
    PICKUP_IN_SOURCE_MONTH,
    TRIP_RULES,
    Rule,
    passes_all,
)
from farehouse.sources.scratch import materialize

# A refund matches the trip it cancels on these columns, with the fare and total negated.
REFUND_JOIN_KEYS = (
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pulocationid",
    "dolocationid",
)


def rule_failures(
    trips: DataFrame, zones: DataFrame, rules: Sequence[Rule] = TRIP_RULES
) -> DataFrame:
    """Report distinct rejected rows, rows failing no other rule, and the quarantined amount, per month and rule.

    Rows are first aggregated by their combination of failed rules, so only a few rows need to be unpivoted.
    """
    failure_flags = {rule.reason: f"CAST({rule.failed} AS INT)" for rule in rules}
    failure_counts = (
        cleaning.with_zones(drop_repeats(drop_lineage_columns(trips)), zones)
        .groupBy(*MONTH_COLUMNS, *aliased_exprs(**failure_flags))
        .agg(*aliased_exprs(rows="count(*)", amount="sum(abs(total_amount))"))
        .withColumn("rules_failed", sum(map(F.col, failure_flags)))
    )
    return (
        failure_counts.unpivot(
            [*MONTH_COLUMNS, "rows", "amount", "rules_failed"],
            None,
            "failure_reason",
            "failed",
        )
        .groupBy(*MONTH_COLUMNS, "failure_reason")
        .agg(
            *aliased_exprs(
                failed_rows="sum(rows * failed)",
                sole_reason_rows="sum(if(rules_failed = 1, rows * failed, 0))",
                failed_share="sum(rows * failed) / sum(rows)",
                amount_held="coalesce(sum(amount) FILTER (WHERE failed = 1), 0)",
            )
        )
    )


def find_out_of_month_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Summarize trips rejected only for arriving in another month's file, by source month and pickup month.

    A trip counts as already loaded if a valid trip has the same natural key. Otherwise it is recoverable.
    """
    other_rules = [rule for rule in TRIP_RULES if rule != PICKUP_IN_SOURCE_MONTH]
    key_col = F.struct(
        *aliased_exprs(**{name: cleaning.normalized(name) for name in NATURAL_KEY})
    ).alias("identity")
    out_of_month = (
        drop_lineage_columns(trips).where(PICKUP_IN_SOURCE_MONTH.failed).distinct()
    )
    candidates = cleaning.valid_trips(out_of_month, zones, other_rules).groupBy(
        key_col,
        source_year_month().alias("source_year_month"),
        year_month("tpep_pickup_datetime").alias("pickup_year_month"),
    )
    candidates = materialize(
        candidates.agg(*aliased_exprs(rows="count(*)", revenue="sum(total_amount)")),
        "strays",
    )

    # With few candidates, Spark pushes this join below the distinct, which avoids shuffling the valid trips.
    valid_keys = cleaning.valid_trips(trips, zones).select(key_col).distinct()
    loaded_keys = valid_keys.join(
        broadcast_if_small(candidates.select("identity")), "identity", "left_semi"
    )
    return (
        candidates.join(
            loaded_keys.withColumn("loaded", F.lit(True)), "identity", "left"
        )
        .groupBy("source_year_month", "pickup_year_month")
        .agg(
            *aliased_exprs(
                stray_rows="sum(rows)",
                already_loaded_rows="sum(if(loaded, rows, 0))",
                recoverable_rows="sum(if(loaded, 0, rows))",
                recoverable_revenue="coalesce(sum(if(loaded, NULL, revenue)), 0)",
            )
        )
    )


def refund_adjusted_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute daily revenue before and after excluding valid trips cancelled by a quarantined refund.

    Matching is one-to-one, so m identical refunds cancel min(m, n) of n matching trips. This needs only the
    two counts per key, not a pairwise join. A trip with a null in a key column is never cancelled.
    """
    flagged_trips = cleaning.with_zones(
        drop_repeats(drop_lineage_columns(trips)), zones
    ).selectExpr("*", "fare_amount < 0 AS is_refund")
    match_counts = (
        flagged_trips.where(F.col("is_refund") | passes_all(TRIP_RULES))
        .groupBy(
            *REFUND_JOIN_KEYS,
            *aliased_exprs(
                fare="abs(fare_amount)", total="if(is_refund, -1, 1) * total_amount"
            ),
        )
        .agg(
            *aliased_exprs(
                trips="count_if(NOT is_refund)", refunds="count_if(is_refund)"
            )
        )
        .where("trips > 0")
        .selectExpr(
            "*",
            "if(vendorid IS NULL OR total IS NULL, 0, least(trips, refunds)) AS cancelled",
        )
    )
    return match_counts.groupBy(
        F.to_date("tpep_pickup_datetime").alias("pickup_date")
    ).agg(
        *aliased_exprs(
            trip_count="sum(trips)",
            gross_revenue="coalesce(sum(total * trips), 0)",
            refunded_trips="sum(cancelled)",
            refunded_amount="coalesce(sum(total * nullifzero(cancelled)), 0)",
            net_revenue="coalesce(sum(total * nullifzero(trips - cancelled)), 0)",
        )
    )
