"""Run monthly loads concurrently while preserving the write order for each table."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from concurrent.futures import CancelledError
from enum import IntEnum
from functools import partial
from threading import Event
from typing import TypeVar

from pyspark.sql import SparkSession

from farehouse.months import Month
from farehouse.session import run_concurrently

T = TypeVar("T")


class Layer(IntEnum):
    """Pipeline stages in execution order. Silver includes quarantine, and gold includes the run log."""

    BRONZE = 0
    SILVER = 1
    GOLD = 2


class Turn:
    """Synchronizes a run with the preceding run and with the most recent earlier run for the same month."""

    def __init__(
        self, previous: Turn | None = None, previous_same_month: Turn | None = None
    ):
        self.seconds_waited = 0.0
        self._ahead = previous
        self._same_month = previous_same_month
        self._left = [Event() for _ in Layer]
        self._broken = False

    def enter(self, layer: Layer) -> None:
        """Release all earlier layers and block until the preceding run has released `layer`."""
        start_time = time.monotonic()
        self._leave(layer)
        self._follow(layer)
        self.seconds_waited += time.monotonic() - start_time
        if self._broken:
            raise CancelledError("An earlier run broke off.")

    def take(self, run: Callable[[Turn], T]) -> T:
        """Call `run` once any earlier run for the same month has finished and bronze is available."""
        try:
            if self._same_month:
                self._same_month._left[Layer.GOLD].wait()
            self.enter(Layer.BRONZE)
            self.seconds_waited = 0.0
            return run(self)
        except BaseException:
            self._broken = True
            raise
        finally:
            self._leave(len(Layer))

    def _follow(self, layer: int) -> None:
        if self._ahead:
            self._ahead._left[layer].wait()
            self._broken |= self._ahead._broken

    def _leave(self, layer_count: int) -> None:
        # Wait even on skipped layers, so the next run cannot enter one before the preceding run releases it.
        for layer in range(layer_count):
            self._follow(layer)
            self._left[layer].set()


def run_pipelined(
    spark: SparkSession, runs: Iterable[tuple[Month, Callable[[Turn], T]]]
) -> list[T]:
    """Execute the runs concurrently, passing each its `Turn`, and return the results in input order.

    Different months can be in bronze, silver and gold at the same time, using cores that would otherwise be idle.
    Runs for the same month never overlap. If a run fails, earlier runs finish, later runs are cancelled before
    entering the failed layer, and the exception is then re-raised.
    """
    jobs, last_turn_by_month, turn = [], {}, None
    for month, run in runs:
        turn = last_turn_by_month[month] = Turn(turn, last_turn_by_month.get(month))
        jobs.append(partial(turn.take, run))
    return run_concurrently(spark, *jobs)
