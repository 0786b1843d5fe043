"""Test the semantic model against a persisted star schema."""

import pytest

from farehouse.operators.modeling import build_fact_from_raw
from farehouse.plans.gold import build_dimensions
from farehouse.reports import dashboard
from farehouse.reports.star import MEASURES, Between, Star
from tests.builders import (
    FEBRUARY,
    JANUARY,
    create_empty_lake,
    create_trips_df,
    make_trip,
)
from tests.compare import assert_same_rows

TRIPS = [
    make_trip(JANUARY, day=1, fare_amount=4.0),
    make_trip(JANUARY, day=1, fare_amount=4.0, extra=1.0),
    make_trip(JANUARY, day=2, pulocationid=3, payment_type=9, total_amount=None),
    make_trip(
        FEBRUARY,
        day=7,
        pulocationid=2,
        dolocationid=1,
        payment_type=2,
        trip_distance=4.0,
        minutes=30,
    ),
]


@pytest.fixture(scope="module")
def star(spark, zones, tmp_path_factory):
    lake = create_empty_lake(spark, tmp_path_factory.mktemp("lake"))
    lake.fact.overwrite(build_fact_from_raw(create_trips_df(spark, TRIPS), zones))
    build_dimensions(lake)
    return Star.from_lake(lake)


def test_report_computes_all_measures(star):
    assert star.report(list(MEASURES)).first().asDict() == {
        "trip_count": 4,
        "total_trips": 3,
        "approx_total_trips": 3,
        "billed_amount": 36,
        "total_revenue": 36,
        "total_fare": 28,
        "total_tips": 8,
        "avg_fare_per_trip": 7,
        "avg_trip_distance": 2.5,
        "avg_duration_minutes": 15,
        "fare_per_mile": 2.8,
    }


@pytest.mark.parametrize(
    ("request_", "expected"),
    [
        ({"by": ["borough"]}, [("Corvane", 2), ("Eastmarrow", 1), (None, 1)]),
        ({"by": ["borough"], "role": "dropoff"}, [("Corvane", 1), ("Eastmarrow", 3)]),
        (
            {"by": ["dropoff_borough"], "where": {"borough": [None, "Corvane"]}},
            [("Eastmarrow", 3)],
        ),
        (
            {"by": ["payment_type_description"]},
            [("Card", 2), ("Notes, coins", 1), (None, 1)],
        ),
        (
            {"by": ["is_holiday", "is_weekend"]},
            [(True, False, 2), (False, False, 1), (False, True, 1)],
        ),
        (
            {"by": ["duration_bin"], "where": {"year_month": Between(202602, 202612)}},
            [(30, 1)],
        ),
        ({"where": {"day_name": []}}, [(0,)]),
    ],
)
def test_report_groups_and_filters_by_attributes(star, request_, expected):
    assert_same_rows(star.report(["trip_count"], **request_), expected)


@pytest.mark.parametrize(
    "request_",
    [
        {"measures": ["profit"]},
        {"measures": []},
        {"by": ["weather"]},
        {"role": "halfway"},
        {"where": {"city": [1]}},
    ],
)
def test_report_rejects_invalid_arguments(star, request_):
    with pytest.raises(ValueError):
        star.report(**{"measures": ["trip_count"], **request_})


def test_visual_applies_all_cross_filters_except_its_own(star):
    page_df = dashboard.cross_filter(
        star, {"month": ["January 2026"], "borough": ["Eastmarrow"]}
    )
    assert_same_rows(
        page_df,
        [
            ("month", "February 2026", 1, 12.0, 10.0),
            ("borough", "Corvane", 2, 24.0, 4.0),
            ("borough", None, 1, 0.0, 10.0),
            ("cards", "all", 0, 0.0, None),
        ],
    )


def test_empty_month_returns_zero_for_chart_and_nulls_for_cards(star):
    assert_same_rows(
        dashboard.revenue_by_month(star, Between(202603, 202603)),
        [(202603, "March 2026", 0.0)],
    )
    assert_same_rows(
        dashboard.month_slicer_cards(star, ("March 2026",)),
        [("March 2026", 202603, None, 0, None)],
    )
