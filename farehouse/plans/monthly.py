"""Orchestrate loading and deleting whole months of lakehouse data."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from enum import StrEnum
from functools import partial
from typing import Any, TypeVar

from pyspark.sql import DataFrame

from farehouse.months import MONTH_COLUMNS, Month, resolve_month, resolve_requests
from farehouse.operators.rules import TRIP_RULES, Rule
from farehouse.plans import gold
from farehouse.plans.bronze import land_month
from farehouse.plans.lakehouse import Lakehouse
from farehouse.plans.quality import (
    QualityFailure,
    require_cleaned,
    require_loaded,
    require_star_tests_pass,
)
from farehouse.plans.run_log import FAILED, SUCCESS, Run, log_runs
from farehouse.plans.silver import clean_month, merge_delivery
from farehouse.plans.turns import Layer, Turn, run_pipelined
from farehouse.sources.landing import MissingDelivery

log = logging.getLogger(__name__)

T = TypeVar("T")


class Scope(StrEnum):
    """How much of the gold layer to refresh after loading a month into the fact table."""

    # Rebuild the dimensions and the entire daily mart, and evaluate the tests for all months.
    ALL = "all"
    # Rebuild the dimensions, but refresh and test only the target month, so cost does not grow with history.
    MONTH = "month"
    # Load only the fact table, for callers that load many months and then build the other models once.
    FACT = "fact"


@dataclass(frozen=True)
class RunOptions:
    """Options for a monthly run. Failed steps are retried up to `retries` times, `pause_seconds` apart.

    `turn` orders this run relative to other concurrent runs.
    """

    scope: Scope = Scope.ALL
    rules: Sequence[Rule] = TRIP_RULES
    retries: int = 2
    pause_seconds: float = 0
    turn: Turn | None = None

    def attempt(self, step: Callable[..., T], *args: Any) -> T:
        """Run a step with retries. `QualityFailure` is never retried; any other error may be transient."""
        for _ in range(self.retries):
            try:
                return step(*args)
            except QualityFailure:
                raise
            except Exception as error:
                log.info(
                    "A step failed and is tried again in %g seconds: %s",
                    self.pause_seconds,
                    error,
                )
                time.sleep(self.pause_seconds)
        return step(*args)


SCHEDULED_RUN = RunOptions()
BACKFILL_RUN = RunOptions(Scope.FACT)


def run_month(
    lake: Lakehouse,
    year: int | None = None,
    month: int | None = None,
    *,
    run_date: date | None = None,
    run_id: str | None = None,
    options: RunOptions = SCHEDULED_RUN,
) -> Run:
    """Process one month from raw files to the star schema, and record it in the run log.

    Defaults to the latest month published as of `run_date`. The month is ingested, cleaned and
    reconciled. The star schema is built and tested only if reconciliation passes.

    A run that fails a quality check is logged and returned as FAILED, with no rollback. Any other error
    is raised once retries are exhausted, with no run log entry. In both cases, or after a crash at any
    point, rerunning the month produces the same tables as an uninterrupted run.
    """
    start_time = time.monotonic()
    turn = options.turn or Turn()
    target_month = resolve_month(year, month, run_date or date.today())
    status, error_message = SUCCESS, None
    try:
        _run_month_steps(lake, target_month, options, turn)
    except QualityFailure as error:
        status, error_message = FAILED, str(error)
        log.warning("The run of %s failed. %s", target_month, error_message)

    turn.enter(Layer.GOLD)
    duration_seconds = time.monotonic() - start_time - turn.seconds_waited
    result = Run(
        run_id or f"run-{uuid.uuid4().hex}",
        target_month,
        status,
        duration_seconds,
        error_message,
    )
    options.attempt(log_runs, lake, [result])
    return result


def _run_month_steps(
    lake: Lakehouse, month: Month, options: RunOptions, turn: Turn
) -> None:
    run_with_retries = options.attempt
    scope = Scope(options.scope)
    run_with_retries(land_month, lake, *month)
    # The initial star schema build reads all of silver, so no other month may be cleaned concurrently.
    turn.enter(Layer.GOLD if scope == Scope.ALL else Layer.SILVER)
    cleaning_result = run_with_retries(clean_month, lake, *month, options.rules)
    run_with_retries(require_cleaned, lake, month, cleaning_result.repeats)
    turn.enter(Layer.GOLD)
    match scope:
        case Scope.ALL:
            run_with_retries(gold.build_star, lake, *month)
        case Scope.MONTH:
            run_with_retries(gold.refresh_star, lake, [month])
        case Scope.FACT:
            run_with_retries(gold.load_fact_months, lake, [month])
    run_with_retries(require_loaded, lake, month)
    if scope != Scope.FACT:
        run_with_retries(
            require_star_tests_pass, lake, None if scope == Scope.ALL else [month]
        )


def run_months(
    lake: Lakehouse, months: Sequence[Month], options: RunOptions = BACKFILL_RUN
) -> list[Run]:
    """Call `run_month` for each month in the given order. Runs overlap as described in `run_pipelined`."""

    def process_month(month: Month, turn: Turn) -> Run:
        return run_month(lake, *month, options=replace(options, turn=turn))

    return run_pipelined(
        lake.spark, ((month, partial(process_month, month)) for month in months)
    )


def process_run_requests(
    lake: Lakehouse, requests: DataFrame, options: RunOptions = BACKFILL_RUN
) -> list[Run]:
    """Process requests ordered by logical date and then run ID, returning one `Run` per request.

    A month that is requested again is reloaded, picking up any changed files. A month with no files fails
    without changing data or blocking other requests. Runs overlap as described in `run_pipelined`.
    """

    def process_request(run_id: str, month: Month, turn: Turn) -> Run:
        try:
            return run_month(
                lake, *month, run_id=run_id, options=replace(options, turn=turn)
            )
        except MissingDelivery as error:
            return Run(run_id, month, FAILED, 0.0, str(error))

    ordered_requests_df = (
        resolve_requests(requests)
        .orderBy("logical_date", "run_id")
        .select("run_id", *MONTH_COLUMNS)
    )
    requested_runs = [
        (run_id, resolve_month(year, month, date.today()))
        for run_id, year, month in ordered_requests_df.collect()
    ]
    return run_pipelined(
        lake.spark,
        (
            (month, partial(process_request, run_id, month))
            for run_id, month in requested_runs
        ),
    )


def load_history(
    lake: Lakehouse, bronze_rows: DataFrame, zones_df: DataFrame
) -> list[Month]:
    """Bulk load multiple months into bronze, silver, quarantine and the fact table, in one pass per layer.

    Used for the initial load from an extract. Returns the months loaded.
    """
    months = lake.bronze.put_months(bronze_rows)
    merge_delivery(lake, lake.bronze.read(months), months, zones_df)
    gold.load_fact_months(lake, months)
    return months


def remove_month(lake: Lakehouse, year: int, month: int) -> None:
    """Delete a source month's rows from the four trip tables. Raw files are kept so the month can be reloaded.

    Fact rows are deleted first, so an interrupted deletion never leaves them without their upstream rows.
    """
    for table in reversed(lake.layers.values()):
        table.empty_month(Month(year, month))
    log.info("Removed %s.", Month(year, month))
