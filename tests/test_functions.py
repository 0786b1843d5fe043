"""Test column expressions against plain Python reference values."""

from datetime import datetime
from hashlib import md5, sha256
from math import inf, nan

import pytest

from farehouse.functions.clock import date_of, minutes_between
from farehouse.functions.keys import (
    NATURAL_KEY,
    TRIP_ID_NULL_TEXT,
    fingerprint,
    trip_id,
    trip_key,
)
from farehouse.functions.numbers import bin_start, whole_cents
from farehouse.operators.cleaning import normalize_types
from farehouse.sources.literals import create_literal_df
from farehouse.sources.schemas import DOUBLE, TIMESTAMP_NTZ, columns
from tests.builders import create_trips_df, make_trip


@pytest.mark.parametrize(
    ("row", "text"),
    [
        (
            make_trip(),
            "1|2026-01-05 07:03:00|2026-01-05 07:13:00|1|2|10.0|1|2.0|12.0|2.0",
        ),
        (
            make_trip(
                pickup=datetime(2026, 3, 8, 2, 30, 0, 120_000),
                passenger_count=2.9,
                fare_amount=1e7,
                vendorid=None,
            ),
            "|2026-03-08 02:30:00.12|2026-03-08 02:40:00.12|1|2|1.0E7|2|2.0|12.0|2.0",
        ),
        (make_trip(**dict.fromkeys(NATURAL_KEY)), "|||||||||"),
    ],
)
def test_trip_key_and_trip_id_hash_natural_key_as_string(spark, row, text):
    parts = text.split("|")
    hash_key, surrogate_key = (
        normalize_types(create_trips_df(spark, [row]))
        .select(trip_key(), trip_id())
        .first()
    )
    assert hash_key == sha256("|".join(filter(None, parts)).encode()).hexdigest()
    assert (
        surrogate_key
        == md5(
            "-".join(part or TRIP_ID_NULL_TEXT for part in parts).encode()
        ).hexdigest()
    )


def test_fingerprint_depends_on_null_position(spark):
    df = create_literal_df(
        spark, [(1.0, None), (None, 1.0)], columns(a=DOUBLE, b=DOUBLE)
    )
    assert len(set(df.select(fingerprint(["a", "b"])).collect())) == 2


def test_minutes_between_truncates_to_seconds_and_ignores_dst(spark):
    cases = {
        (datetime(2026, 1, 1, 0, 0, 0, 999_999), datetime(2026, 1, 1, 0, 0, 1)): 1 / 60,
        (datetime(2026, 1, 1, 0, 0, 0, 1), datetime(2026, 1, 1, 0, 0, 0, 999_999)): 0,
        (datetime(2026, 3, 8, 1, 30), datetime(2026, 3, 8, 3, 30)): 120,
    }
    df = create_literal_df(spark, cases, columns(a=TIMESTAMP_NTZ, b=TIMESTAMP_NTZ))
    assert [
        minutes for (minutes,) in df.select(minutes_between("a", "b")).collect()
    ] == list(cases.values())


@pytest.mark.parametrize(
    ("expression", "cases"),
    [
        (
            lambda: whole_cents("x"),
            {
                0.125: 13,
                -0.125: -13,
                0.29: 29,
                0.0: 0,
                nan: None,
                -inf: None,
                None: None,
            },
        ),
        (
            lambda: whole_cents("x"),
            {1.005: 101, -1.005: -101, 0.285: 29, 0.145: 15, 1.00499: 100},
        ),
        (
            lambda: bin_start("x", 5),
            {0.0: 0, 4.99: 0, 10.0: 10, -0.1: -5, -5.0: -5, None: None},
        ),
    ],
    ids=["whole_cents", "half cents", "bin_start"],
)
def test_numeric_rounding_and_binning(spark, expression, cases):
    df = create_literal_df(spark, ([value] for value in cases), columns(x=DOUBLE))
    assert [result for (result,) in df.select(expression()).collect()] == list(
        cases.values()
    )


def test_date_of_handles_day_boundaries(spark):
    days = [
        (1969, 12, 31),
        (1970, 1, 1),
        (2024, 2, 29),
        (2026, 3, 8),
        (2026, 11, 1),
        (2074, 5, 31),
    ]
    timestamps = [
        datetime(*day, *time)
        for day in days
        for time in [(0, 0), (23, 59, 59, 999_999)]
    ]
    df = create_literal_df(
        spark,
        [(timestamp,) for timestamp in [*timestamps, None]],
        columns(moment=TIMESTAMP_NTZ),
    )
    dates = [day for (day,) in df.selectExpr(date_of("moment")).collect()]
    assert dates == [*(timestamp.date() for timestamp in timestamps), None]
