"""Semantic model: named measures and the relationships between the fact table and its dimensions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.clock import source_year_month
from farehouse.functions.columns import aliased_exprs
from farehouse.functions.numbers import bin_start
from farehouse.months import (
    MONTH_COLUMNS,
    Month,
    in_month_range,
    in_months,
    parse_month_labels,
)
from farehouse.operators import modeling
from farehouse.operators.lookups import broadcast_if_small
from farehouse.plans.lakehouse import Lakehouse
from farehouse.sources.extract import Extract

DURATION_BIN_MINUTES = 5

MEASURES = {
    "trip_count": "count(*)",
    "total_trips": "count(DISTINCT trip_id)",
    "approx_total_trips": "approx_count_distinct(trip_id, 0.01)",
    "billed_amount": "sum(total_amount)",
    "total_revenue": "coalesce(sum(total_amount), 0)",
    "total_fare": "coalesce(sum(fare_amount), 0)",
    "total_tips": "coalesce(sum(tip_amount), 0)",
    "avg_fare_per_trip": "try_divide(sum(fare_amount), count(*))",
    "avg_trip_distance": "avg(trip_distance)",
    "avg_duration_minutes": "avg(trip_duration_minutes)",
    "fare_per_mile": "try_divide(sum(fare_amount), sum(trip_distance))",
}

DATE_ATTRIBUTES = (
    "date_day",
    "day",
    "day_of_week",
    "day_name",
    "month_name",
    "is_weekend",
    "is_holiday",
    "holiday_name",
    "year_month_label",
)
LOCATION_ATTRIBUTES = ("borough", "zone_name", "service_zone", "borough_sort_order")
PAYMENT_ATTRIBUTES = ("payment_type_description",)

LocationRole = Literal["pickup", "dropoff"]
LOCATION_ROLES = ("pickup", "dropoff")


@dataclass(frozen=True)
class Between:
    """An inclusive range filter from `low` to `high`."""

    low: Any
    high: Any


# Maps each attribute to a range or a collection of allowed values. Include None in the collection to match nulls.
Selections = Mapping[str, Between | Collection[Any]]


def build_selection_filter(selections: Selections) -> Column:
    """Build a predicate that matches rows satisfying every selection."""
    return reduce(
        operator.and_,
        (
            _build_attribute_filter(F.col(name), selection)
            for name, selection in selections.items()
        ),
        F.lit(True),
    )


def _build_attribute_filter(
    attribute: Column, selection: Between | Collection[Any]
) -> Column:
    if isinstance(selection, Between):
        return attribute.between(selection.low, selection.high)
    if isinstance(selection, str):
        raise TypeError(f"A selection lists values: write [{selection!r}].")
    is_selected = attribute.isin([value for value in selection if value is not None])
    return is_selected | attribute.isNull() if None in selection else is_selected


def build_partition_filter(selections: Selections) -> Column:
    """Convert month selections to a predicate on `year` and `month` for partition pruning and predicate pushdown."""
    year_months = selections.get("year_month")
    labels = selections.get("year_month_label")
    conditions = []
    if isinstance(year_months, Between):
        conditions.append(
            in_month_range(
                Month.numbered(year_months.low), Month.numbered(year_months.high)
            )
        )
    elif year_months is not None:
        conditions.append(
            in_months(
                Month.numbered(year_month)
                for year_month in year_months
                if year_month is not None
            )
        )
    if isinstance(labels, Collection) and None not in labels:
        conditions.append(in_months(parse_month_labels(labels)))
    return reduce(operator.and_, conditions, F.lit(True))


@dataclass(frozen=True)
class Star:
    """The fact table and its dimensions. Each dimension is loaded lazily, when a report uses its attributes."""

    fact: DataFrame
    dates: Callable[[], DataFrame]
    locations: Callable[[], DataFrame]
    payment_types: Callable[[], DataFrame]

    @classmethod
    def from_lake(
        cls, lake: Lakehouse, months: Collection[Month] | None = None
    ) -> Star:
        """Load the stored star schema, optionally limited to `months`.

        Reports scan only the fact columns and month partitions they use.
        """
        return cls(
            lake.fact.read(months),
            lake.dim_date.read,
            lake.dim_location.read,
            lake.dim_payment_type.read,
        )

    @classmethod
    def from_extract(
        cls, spark: SparkSession, data_dir: str, trips_table: str = "raw_trips"
    ) -> Star:
        """Build the star schema from an extract on the fly, at the cost of deduplicating trips for every report."""
        extract = Extract(spark, data_dir)
        zones_df = extract.zones()
        return cls(
            modeling.build_fact_from_raw(extract.trips(trips_table), zones_df),
            lambda: modeling.build_date_dimension(extract.holidays()),
            lambda: modeling.build_location_dimension(zones_df),
            extract.payment_types,
        )

    def report(
        self,
        measures: Sequence[str],
        by: Sequence[str] = (),
        where: Selections | None = None,
        role: LocationRole = "pickup",
    ) -> DataFrame:
        """Aggregate the requested `MEASURES` over trips matching `where`, grouped by the `by` attributes."""
        if not measures or not MEASURES.keys() >= set(measures):
            raise ValueError(
                f"Choose measures from {sorted(MEASURES)}, not {list(measures)}."
            )
        trips_df = self.trips([*by, *(where or {})], role)
        trips_df = (
            trips_df.where(
                build_selection_filter(where) & build_partition_filter(where)
            )
            if where
            else trips_df
        )
        return trips_df.groupBy(*by).agg(
            *aliased_exprs(**{name: MEASURES[name] for name in measures})
        )

    def trips(
        self, attributes: Iterable[str], role: LocationRole = "pickup"
    ) -> DataFrame:
        """Enrich the fact table with `attributes`. Dimensions are left-joined, so unmatched trips get nulls.

        An attribute is a fact column, `year_month`, `duration_bin`, or a dimension column. Location attributes
        refer to the `role` location unless they have an explicit role prefix, as in `dropoff_borough`.
        """
        if role not in LOCATION_ROLES:
            raise ValueError(f"The role is one of {LOCATION_ROLES}, not {role!r}.")
        duration_bin = bin_start("trip_duration_minutes", DURATION_BIN_MINUTES)
        trips_df = self.fact.withColumns(
            {"year_month": source_year_month(), "duration_bin": duration_bin}
        )
        missing = set(attributes) - set(trips_df.columns)
        for load_dimension, join_keys, attribute_map in self._relationships(role):
            if requested := {
                name: column
                for name, column in attribute_map.items()
                if name in missing
            }:
                exprs = (
                    f"{column} AS {name}"
                    for name, column in {**join_keys, **requested}.items()
                )
                trips_df = trips_df.join(
                    broadcast_if_small(load_dimension().selectExpr(*exprs)),
                    list(join_keys),
                    "left",
                )
                missing -= requested.keys()
        if missing:
            raise ValueError(f"Unknown attributes: {sorted(missing)}.")
        return trips_df

    def _relationships(
        self, role: LocationRole
    ) -> Iterable[tuple[Callable[[], DataFrame], dict, dict]]:
        """Yield each dimension's loader, join keys and attributes. Both dicts map trip columns to dimension columns."""
        # Trips are partitioned by pickup month, so also joining on the month lets date filters prune fact partitions.
        date_keys = {
            "pickup_date": "date_day",
            **{name: name for name in MONTH_COLUMNS},
        }
        yield self.dates, date_keys, {name: name for name in DATE_ATTRIBUTES}
        for location_role in LOCATION_ROLES:
            prefixes = (
                (f"{location_role}_", "")
                if location_role == role
                else (f"{location_role}_",)
            )
            attribute_map = {
                prefix + name: name
                for prefix in prefixes
                for name in LOCATION_ATTRIBUTES
            }
            yield self.locations, {
                f"{location_role}_location_id": "location_id"
            }, attribute_map
        yield self.payment_types, {"payment_type_id": "payment_type_id"}, {
            name: name for name in PAYMENT_ATTRIBUTES
        }
