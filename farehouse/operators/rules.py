"""Row-level validation rules, declared as data so that jobs can be configured with different rule sets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from farehouse.functions.clock import date_of

_PICKUP_DATE = date_of("tpep_pickup_datetime")


@dataclass(frozen=True)
class Rule:
    """A SQL predicate that rows must satisfy (`demand`) and the quarantine `reason` for rows that fail it.

    A null result counts as a failure, so every row is either valid or quarantined. Predicates can reference
    the raw columns, the source `year` and `month`, and the columns added by `cleaning.with_zones`.
    """

    reason: str
    demand: str

    @property
    def failed(self) -> str:
        """A SQL predicate that is true for rows that violate the rule. It never evaluates to null."""
        return f"(({self.demand}) IS NOT TRUE)"


# Monthly files include some trips from just across the month boundaries. Quarantining them lets every
# downstream layer treat the source month as the pickup month.
PICKUP_IN_SOURCE_MONTH = Rule(
    "pickup_month_mismatch",
    f"year({_PICKUP_DATE}) = year AND month({_PICKUP_DATE}) = month",
)

# Trip validation rules, in the order their failure reasons are reported.
TRIP_RULES = (
    Rule("trip_distance_not_positive", "trip_distance > 0"),
    Rule("fare_amount_negative", "fare_amount >= 0"),
    Rule("pickup_not_before_dropoff", "tpep_pickup_datetime < tpep_dropoff_datetime"),
    Rule(
        "pickup_year_implausible",
        "tpep_pickup_datetime >= TIMESTAMP_NTZ '2020-01-01' AND tpep_pickup_datetime < TIMESTAMP_NTZ '2028-01-01'",
    ),
    Rule("invalid_pickup_location_id", "pickup_is_listed"),
    Rule("invalid_dropoff_location_id", "dropoff_is_listed"),
    PICKUP_IN_SOURCE_MONTH,
)

# Legacy rule set: no pickup year or month checks, and an ID range check instead of the zone lookup.
ID_RANGE_RULES = (
    *TRIP_RULES[:3],
    Rule("invalid_pickup_location_id", "pulocationid BETWEEN 1 AND 265"),
    Rule("invalid_dropoff_location_id", "dolocationid BETWEEN 1 AND 265"),
)


def passes_all(rules: Sequence[Rule]) -> Column:
    """Return a filter for valid rows, built as a plain conjunction to allow predicate pushdown."""
    return F.expr(" AND ".join(f"({rule.demand})" for rule in rules) or "true")


def fails_any(rules: Sequence[Rule]) -> Column:
    """Return a non-null predicate matching exactly the rows that `passes_all` filters out."""
    return F.expr(" OR ".join(rule.failed for rule in rules) or "false")


def failure_reasons(rules: Sequence[Rule]) -> Column:
    """Return an array of each row's failure reasons in rule order. The array is empty for valid rows."""
    reasons = F.array(*(F.when(F.expr(rule.failed), rule.reason) for rule in rules))
    return F.array_compact(reasons.cast("array<string>"))
