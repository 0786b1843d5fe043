"""Reprocess loaded months after a validation rule or zone lookup change, and report the impact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.columns import aliased_exprs, quoted
from farehouse.months import MONTH_COLUMNS
from farehouse.operators import cleaning
from farehouse.operators.dedupe import business_columns
from farehouse.operators.rules import TRIP_RULES, Rule, fails_any
from farehouse.operators.totals import select_monthly_measures, totals_by_month
from farehouse.plans.lakehouse import Lakehouse
from farehouse.plans.silver import clean_months
from farehouse.sources.schemas import ZONE_NAMES
from farehouse.sources.scratch import materialize, temporary_tables


def apply_rules(lake: Lakehouse, rules: Sequence[Rule] = TRIP_RULES) -> DataFrame:
    """Reprocess all bronze months with `rules` and return monthly counts of silver deletes and inserts.

    Counts come from a row-level diff of silver before and after, so they reconcile for any rule set.
    Revalidating the stored rows is not enough: cleaning sees fractional values that are truncated in silver.
    """
    months = lake.bronze.months()
    hash_columns = [
        name
        for name in business_columns(lake.silver.read())
        if name not in ZONE_NAMES.names
    ]
    row_hash = f"unhex(md5(to_json(struct({', '.join(map(quoted, hash_columns))}))))"
    with temporary_tables(lake.spark, "rule-change") as materializer:
        before_df = materializer(
            select_monthly_measures(
                lake.silver.read(), digest=row_hash, old="1", new="0"
            )
        )
        clean_months(lake, months, rules)
        combined_df = before_df.union(
            select_monthly_measures(
                lake.silver.read(), digest=row_hash, old="0", new="1"
            )
        )
        hash_counts_df = combined_df.groupBy(*MONTH_COLUMNS, "digest").agg(
            *aliased_exprs(old="sum(old)", new="sum(new)")
        )
        change_counts_df = select_monthly_measures(
            hash_counts_df,
            rows_before="old",
            rows_deleted="greatest(old - new, 0)",
            rows_inserted="greatest(new - old, 0)",
            rows_after="new",
        )
        totals_df = totals_by_month(
            change_counts_df,
            select_monthly_measures(lake.quarantine.read(), quarantined_after="1"),
            months=months,
        )
        return materialize(totals_df, "movements")


def apply_zone_lookup(
    lake: Lakehouse, revised_zones_df: DataFrame, rules: Sequence[Rule] = TRIP_RULES
) -> DataFrame:
    """Publish a revised zone lookup, reprocess every month, and return the result of `compute_zone_changes`."""
    changes_df = materialize(
        compute_zone_changes(
            lake.silver.read(), lake.quarantine.read(), revised_zones_df, rules
        ),
        "zones",
    )
    lake.landing.deliver_lookup("zone_lookup", revised_zones_df)
    clean_months(lake, lake.bronze.months(), rules)
    return changes_df


def compute_zone_changes(
    silver_df: DataFrame,
    quarantine_df: DataFrame,
    revised_zones_df: DataFrame,
    rules: Sequence[Rule] = TRIP_RULES,
) -> DataFrame:
    """Return one row per trip key that a revised zone lookup inserts, updates or deletes in silver.

    Rows include the revised borough and zone names, which are null for deletes. Only changed rows are shuffled.
    """
    zone_names = F.struct(*ZONE_NAMES.names)
    is_invalid = fails_any(rules)
    revalidated_df = cleaning.with_zones(
        silver_df.withColumn("former_names", zone_names), revised_zones_df
    ).select(
        "trip_key",
        F.when(is_invalid, "delete")
        .when(~zone_names.eqNullSafe(F.col("former_names")), "update")
        .alias("change_type"),
        F.when(~is_invalid, zone_names).alias("names"),
    )
    inserts_df = cleaning.valid_trips(quarantine_df, revised_zones_df, rules).select(
        "trip_key", F.lit("insert"), zone_names
    )
    changes_df = revalidated_df.where("change_type IS NOT NULL").union(inserts_df)
    change_counts_df = changes_df.groupBy(*changes_df.columns).agg(
        *aliased_exprs(row_count="count(*)")
    )
    return change_counts_df.select("trip_key", "change_type", "row_count", "names.*")
