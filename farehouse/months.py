"""Calendar month utilities. Trips are ingested, stored, overwritten and deleted by month."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTH_COLUMNS = ("year", "month")

# Default month for manually triggered jobs.
DEFAULT_YEAR = 2026
DEFAULT_MONTH = 1

# The source publishes a month's file this many months later.
PUBLISH_LAG_MONTHS = 4

# Month names used by the calendar dimension, independent of the system locale.
MONTH_NAMES = "January February March April May June July August September October November December".split()

RAW_FOLDER_FORMAT = "year=%04d/month=%02d"


class Month(NamedTuple):
    year: int
    month: int

    @classmethod
    def numbered(cls, year_month: int | str) -> Month:
        """Parse a YYYYMM value such as 202601."""
        return cls(*divmod(int(year_month), 100))

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    @property
    def raw_folder(self) -> str:
        """The zero-padded partition directory for this month's raw files."""
        return RAW_FOLDER_FORMAT % self


def in_months(months: Iterable[Month]) -> Column:
    """Build a predicate on `year` and `month` that matches `months` and supports partition pruning."""
    year_predicates = (
        f"year = {year:d} AND month IN ({', '.join(f'{month:d}' for _, month in year_months)})"
        for year, year_months in groupby(sorted(months), key=itemgetter(0))
    )
    return F.expr(" OR ".join(year_predicates) or "false")


def in_month_range(first: Month, last: Month) -> Column:
    """Build a predicate like `in_months` for the range `first` to `last`, inclusive."""
    return F.expr(
        f"(year > {first.year:d} OR year = {first.year:d} AND month >= {first.month:d})"
        f" AND (year < {last.year:d} OR year = {last.year:d} AND month <= {last.month:d})"
    )


def parse_month_labels(labels: Iterable[str]) -> list[Month]:
    """Parse labels such as `January 2026`, skipping any that do not match this format."""
    parts = (str(label).partition(" ") for label in labels)
    valid_parts = (
        (year, name)
        for name, _, year in parts
        if name in MONTH_NAMES and year.isdecimal()
    )
    return [Month(int(year), MONTH_NAMES.index(name) + 1) for year, name in valid_parts]


def with_month(df: DataFrame, month: Month) -> DataFrame:
    """Add `year` and `month` as literal columns."""
    return df.withColumns(
        {name: F.lit(value) for name, value in zip(MONTH_COLUMNS, month)}
    )


def with_month_of(df: DataFrame, date_column: str) -> DataFrame:
    """Add `year` and `month` columns derived from a date or timestamp column."""
    return df.selectExpr(
        "*", f"year({date_column}) AS year", f"month({date_column}) AS month"
    )


def collect_distinct_months(df: DataFrame) -> list[Month]:
    """Collect the distinct months, oldest first. The result stays small regardless of the row count."""
    return sorted(Month(*row) for row in df.select(*MONTH_COLUMNS).distinct().collect())


def resolve_month(
    year: int | None, month: int | None, run_date: date, lag: int = PUBLISH_LAG_MONTHS
) -> Month:
    """Return the requested month if fully specified, otherwise the latest month published by `run_date`."""
    if year and month:
        return Month(year, month)
    published_year, month_index = divmod(
        run_date.year * 12 + run_date.month - 1 - lag, 12
    )
    return Month(published_year, month_index + 1)


def resolve_requests(requests: DataFrame, lag: int = PUBLISH_LAG_MONTHS) -> DataFrame:
    """Apply the `resolve_month` logic to a DataFrame of run requests.

    Adds `is_explicit`, `year`, `month` and `raw_folder`. Invalid requests are not rejected, so they
    remain visible in the output with a null `raw_folder`.
    """
    published_date_sql = f"add_months(CAST(logical_date AS DATE), {-lag:d})"
    return (
        requests.selectExpr(
            "*", "(param_year <> 0 AND param_month <> 0) IS TRUE AS is_explicit"
        )
        .selectExpr(
            "*",
            f"if(is_explicit, param_year, year({published_date_sql})) AS year",
            f"if(is_explicit, param_month, month({published_date_sql})) AS month",
        )
        .selectExpr(
            "*",
            "CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12"
            f" THEN format_string('{RAW_FOLDER_FORMAT}', year, month) END AS raw_folder",
        )
    )
