"""Test target month resolution and month filtering."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farehouse.months import (
    PUBLISH_LAG_MONTHS,
    Month,
    in_months,
    collect_distinct_months,
    resolve_month,
    resolve_requests,
)
from farehouse.sources import schemas
from farehouse.sources.literals import create_literal_df


@pytest.mark.parametrize(
    ("year", "month", "run_date", "expected"),
    [
        (2025, 8, date(2026, 9, 1), Month(2025, 8)),
        (None, None, date(2026, 5, 31), Month(2026, 1)),
        (None, None, date(2026, 4, 1), Month(2025, 12)),
        (2025, None, date(2026, 6, 30), Month(2026, 2)),
        (0, 8, date(2026, 1, 15), Month(2025, 9)),
    ],
)
def test_month_override_requires_both_year_and_month(year, month, run_date, expected):
    assert resolve_month(year, month, run_date) == expected


@settings(database=None)
@given(st.dates(date(1990, 1, 1), date(2100, 1, 1)))
def test_scheduled_run_applies_publish_lag(run_date):
    year, month = resolve_month(None, None, run_date)
    assert 1 <= month <= 12
    assert (run_date.year - year) * 12 + run_date.month - month == PUBLISH_LAG_MONTHS


def test_resolve_requests_matches_resolve_month(spark):
    requests = [
        ("run", datetime(2026, logical_month, 28, 23, 59), year, month)
        for logical_month in range(1, 13)
        for year, month in [
            (None, None),
            (2025, 8),
            (2025, 0),
            (None, 3),
            (2026, 13),
            (-1, 2),
            (10_000, 1),
        ]
    ]
    for row in resolve_requests(
        create_literal_df(spark, requests, schemas.RUN_REQUESTS)
    ).collect():
        month = resolve_month(row.param_year, row.param_month, row.logical_date)
        is_valid = 1 <= month.year <= 9999 and 1 <= month.month <= 12
        assert (row.year, row.month, row.raw_folder) == (
            *month,
            month.raw_folder if is_valid else None,
        )


def test_raw_folders_are_zero_padded():
    assert Month(987, 3).raw_folder == "year=0987/month=03"


@pytest.mark.parametrize(
    "chosen", [[], [Month(2025, 2)], [Month(2026, 3), Month(2025, 2), Month(2026, 1)]]
)
def test_in_months_filters_on_year_month_pairs(spark, chosen):
    df = create_literal_df(
        spark,
        [(year, month) for year in (2025, 2026) for month in (1, 2, 3)],
        schemas.MONTH,
    )
    assert collect_distinct_months(df.where(in_months(chosen))) == sorted(chosen)
