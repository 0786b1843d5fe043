"""Registry of streaming jobs, and a runner that starts them along with their upstream dependencies."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery

from farehouse.plans.lakehouse import Lakehouse
from farehouse.streaming import layers, metrics
from farehouse.streaming.arrivals import start_distinct_trips, start_layout_check
from farehouse.streaming.sinks import CATCH_UP, StreamSettings

StreamStarter = Callable[[Lakehouse, StreamSettings], StreamingQuery]


class StreamingJob(NamedTuple):
    start: StreamStarter
    needs: StreamStarter | None


JOBS = {
    "bronze": StreamingJob(layers.start_bronze, start_layout_check),
    "silver": StreamingJob(layers.start_silver, start_distinct_trips),
    "quarantine": StreamingJob(layers.start_quarantine, start_distinct_trips),
    "fact": StreamingJob(layers.start_fact_upsert, None),
    "daily-metrics": StreamingJob(metrics.start_daily_metrics, start_distinct_trips),
    "borough-demand": StreamingJob(metrics.start_borough_demand, start_distinct_trips),
    "vendor-alerts": StreamingJob(metrics.start_vendor_alerts, start_distinct_trips),
}


def run_streams(
    lake: Lakehouse, names: Sequence[str], settings: StreamSettings = CATCH_UP
) -> list[StreamingQuery]:
    """Run the named jobs until all terminate, and return their queries. If one fails, the others are stopped.

    Shared dependencies run only once. In catch-up mode, dependencies finish before the jobs start.
    """
    jobs = [JOBS[name] for name in dict.fromkeys(names)]
    with ExitStack() as stack:

        def start_stream(starter: StreamStarter) -> StreamingQuery:
            query = starter(lake, settings)
            stack.callback(query.stop)
            return query

        upstream = [
            start_stream(starter)
            for starter in dict.fromkeys(job.needs for job in jobs if job.needs)
        ]
        if not settings.every:
            _await_all(upstream)
        queries = [start_stream(job.start) for job in jobs]
        _await_all([*upstream, *queries])
    return queries


def _await_all(queries: Sequence[StreamingQuery]) -> None:
    while queries:
        queries = [query for query in queries if not query.awaitTermination(timeout=1)]
