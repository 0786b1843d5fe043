"""Spark session defaults and concurrent execution of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

OPEN_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# These settings do not affect results, so jobs can also run in an externally created session.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Each task writes only a few month partitions, so concurrent writers are cheaper than sorting by month.
    OPEN_WRITERS_SETTING: "12",
    # A monthly run compiles more classes than the default limit of 100. A larger cache lets later months reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression dominates planning time for short jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("farehouse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent writers to avoid buffering and sorting in partitioned writes, unless already configured."""
    if spark.conf.get(OPEN_WRITERS_SETTING, None) is None:
        spark.conf.set(OPEN_WRITERS_SETTING, DEFAULT_SETTINGS[OPEN_WRITERS_SETTING])


@contextmanager
def overridden(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently so that small jobs can use cores left idle by large ones.

    Returns results in submission order. Waits for all jobs to finish before raising the first error, if any.
    An interrupt cancels jobs that have not started.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        try:
            wait(futures)
        finally:
            pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures]
