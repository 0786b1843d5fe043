"""Test the concurrency and ordering guarantees of pipelined runs."""

from datetime import datetime
from threading import Event

import pytest

from farehouse.plans import gold, monthly
from farehouse.plans.turns import Layer, run_pipelined
from farehouse.sources import schemas
from farehouse.sources.literals import create_literal_df
from tests.builders import (
    AUGUST,
    FEBRUARY,
    JANUARY,
    write_raw_file,
    make_trips_with_fares,
)
from tests.compare import values


def test_backfill_pipelines_different_months_and_serializes_same_month(
    spark, lake, monkeypatch
):
    steps, august_landed = [], Event()
    original_land = monthly.land_month
    original_load = gold.load_fact_months

    def spy_land_month(lake, *month):
        steps.append(("bronze", month))
        original_land(lake, *month)
        if month == AUGUST:
            august_landed.set()

    def spy_load_fact_months(lake, months):
        august_landed.wait(30)
        original_load(lake, months)
        steps.append(("fact", *months))

    monkeypatch.setattr(monthly, "land_month", spy_land_month)
    monkeypatch.setattr(gold, "load_fact_months", spy_load_fact_months)
    write_raw_file(lake.landing, JANUARY, make_trips_with_fares(JANUARY, 1, 1, -2))
    write_raw_file(lake.landing, AUGUST, make_trips_with_fares(AUGUST, 3))
    requested_months = [JANUARY, AUGUST, JANUARY]
    requests = [
        (f"run-{day}", datetime(2026, 7, day), *month)
        for day, month in enumerate(requested_months, 1)
    ]

    runs = monthly.process_run_requests(
        lake, create_literal_df(spark, requests, schemas.RUN_REQUESTS)
    )

    assert all(run.succeeded for run in runs)
    assert steps[:3] == [("bronze", JANUARY), ("bronze", AUGUST), ("fact", JANUARY)]
    for layer in ("bronze", "fact"):
        assert [
            month for step_layer, month in steps if step_layer == layer
        ] == requested_months
    assert values(lake.fact.read(), "fare_amount") == [1, 3]


def test_run_order_is_preserved_when_a_run_exits_early(spark):
    completion_order, fast_run_finished = [], Event()

    def slow_run(turn):
        turn.enter(Layer.GOLD)
        fast_run_finished.wait(0.5)
        completion_order.append("slow")

    def fast_run(turn):
        turn.enter(Layer.GOLD)
        completion_order.append("quick")
        fast_run_finished.set()

    run_pipelined(
        spark, [(AUGUST, slow_run), (JANUARY, lambda turn: None), (FEBRUARY, fast_run)]
    )
    assert completion_order == ["slow", "quick"]


def test_failure_lets_earlier_runs_finish_and_cancels_later_runs(spark):
    silver_entries = []

    def successful_run(turn):
        turn.enter(Layer.SILVER)
        silver_entries.append(turn)
        turn.enter(Layer.GOLD)

    def failing_run(turn):
        turn.enter(Layer.SILVER)
        raise OSError("The store is away.")

    with pytest.raises(OSError, match="away"):
        run_pipelined(
            spark,
            [
                (AUGUST, successful_run),
                (JANUARY, failing_run),
                *[(FEBRUARY, successful_run), (AUGUST, successful_run)] * 10,
            ],
        )
    assert len(silver_entries) == 1
