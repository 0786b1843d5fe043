"""Synthetic invalid and edge-case trips for tests, keyed by the table they are appended to."""

from __future__ import annotations

from datetime import datetime, timedelta
from math import inf, nan

from farehouse.months import Month
from farehouse.sources.schemas import RAW_TRIP
from tests.builders import AUGUST, JANUARY, Trip, make_trip

OCTOBER = Month(2025, 10)
NOVEMBER = Month(2025, 11)
MARCH = Month(2026, 3)
APRIL = Month(2026, 4)
JUNE = Month(2026, 6)


def _make_boundary_trips(month: Month) -> list[Trip]:
    month_start = datetime(*month, 1)
    microsecond = timedelta(microseconds=1)
    return [
        *(make_trip(month, **{name: None}) for name in RAW_TRIP.names),
        *[make_trip(month, **dict.fromkeys(RAW_TRIP.names))] * 2,
        make_trip(month, pickup=month_start),
        make_trip(month, pickup=month_start - microsecond),
        make_trip(month, pickup=month_start + 999_999 * microsecond, minutes=0.001),
        make_trip(month, pickup=month_start + 120_000 * microsecond, minutes=0.001),
        *(make_trip(month, minutes=minutes) for minutes in (-1, 0, 5, 3 * 24 * 60)),
        *(
            make_trip(month, pickup=datetime(year, month.month, 9))
            for year in (1969, 2019, 2027, 2099)
        ),
        *(make_trip(month, trip_distance=miles) for miles in (-1.0, 0.0, 0.01, 900.0)),
        *(make_trip(month, fare_amount=fare) for fare in (-0.01, 0.0, 0.125, 5000.0)),
        *(
            make_trip(month, passenger_count=passengers)
            for passengers in (-0.5, 0.0, 1.9, 3e9)
        ),
        *(make_trip(month, ratecodeid=code) for code in (1.5, 3e9)),
        *(make_trip(month, store_and_fwd_flag=flag) for flag in ("", "n", "N ", "Ñ")),
        *(
            make_trip(month, pulocationid=zone, dolocationid=zone)
            for zone in (-1, 0, 264, 265, 2**40)
        ),
        make_trip(month, payment_type=2**40),
    ]


def _make_refunded_trips(month: Month) -> list[Trip]:
    refund = {"fare_amount": -10.0, "total_amount": -12.0}
    return [
        *(make_trip(month, day=11, tip_amount=tip) for tip in (1.0, 2.0, 3.0)),
        *(make_trip(month, day=11, tip_amount=-tip, **refund) for tip in (1.0, 2.0)),
        make_trip(month, day=12),
        *(make_trip(month, day=12, tip_amount=-tip, **refund) for tip in (1.0, 2.0)),
        make_trip(month, day=13, vendorid=None),
        make_trip(month, day=13, vendorid=None, **refund),
    ]


def _make_skewed_trips(month: Month) -> list[Trip]:
    """Return many exact duplicates of one row and many distinct rows that share one natural key."""
    return [make_trip(month, day=20)] * 1500 + [
        make_trip(month, day=21, extra=cents / 100) for cents in range(300)
    ]


# In the test time zone, the first pickup falls in the DST gap and the second in the DST overlap.
_DST_TRANSITION_TRIPS = [
    make_trip(MARCH, pickup=datetime(2026, 3, 8, 2, 30), minutes=45),
    make_trip(NOVEMBER, pickup=datetime(2025, 11, 2, 1, 30), minutes=45),
]

EDGE_CASE_TRIPS = {
    "raw_trips": [
        *_make_boundary_trips(JANUARY),
        *_make_boundary_trips(APRIL),
        *_make_refunded_trips(MARCH),
        *_make_skewed_trips(APRIL),
        *_DST_TRANSITION_TRIPS,
        make_trip(OCTOBER),
        make_trip(MARCH, pickup=datetime(2026, 4, 1)),
    ],
    "reissued_trips": [
        *_make_boundary_trips(APRIL)[::2],
        *_make_boundary_trips(AUGUST),
        make_trip(OCTOBER, fare_amount=-1.0),
    ],
    "extended_trips": [
        *_make_boundary_trips(JUNE),
        *(
            make_trip(JUNE, dispatch_note=note)
            for note in ("", ' two\n"lines" ', "雨" * 5000)
        ),
    ],
}

NON_FINITE_TRIPS = {
    table: [
        make_trip(month, day=day, **{name: value})
        for name in (
            "trip_distance",
            "fare_amount",
            "total_amount",
            "passenger_count",
            "extra",
        )
        for day, value in ((6, nan), (6, nan), (7, inf), (8, -inf))
    ]
    for table, month in (
        ("raw_trips", APRIL),
        ("reissued_trips", APRIL),
        ("extended_trips", JUNE),
    )
}

REJECTED_TRIPS = {
    table: [make_trip(month, trip_distance=0.0)]
    for table, month in (
        ("raw_trips", JANUARY),
        ("reissued_trips", JANUARY),
        ("extended_trips", JUNE),
    )
}
