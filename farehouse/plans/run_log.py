"""Pipeline run log: one row per run, with per-layer row counts for the processed month."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from farehouse.months import MONTH_COLUMNS, Month
from farehouse.plans.lakehouse import Lakehouse
from farehouse.plans.quality import count_layer_rows
from farehouse.sources.literals import create_literal_df
from farehouse.sources.schemas import DOUBLE, INT, STRING, columns

SUCCESS = "SUCCESS"
FAILED = "FAILED"

_RUN_SCHEMA = columns(
    run_id=STRING, year=INT, month=INT, run_status=STRING, seconds=DOUBLE
)


@dataclass(frozen=True)
class Run:
    """Outcome of a pipeline run. `problem` holds the failure reason, if any."""

    run_id: str
    month: Month
    status: str
    seconds: float
    problem: str | None = None

    @property
    def succeeded(self) -> bool:
        return self.status == SUCCESS


def log_runs(lake: Lakehouse, runs: Sequence[Run]) -> None:
    """Append one row per run with its month's current row count in each layer and a UTC logging timestamp.

    The log is created if missing. It is append-only: existing rows are never updated, even for the same run.
    """
    counts_df = count_layer_rows(lake, {run.month for run in runs})
    runs_df = create_literal_df(
        lake.spark,
        ((r.run_id, *r.month, r.status, r.seconds) for r in runs),
        _RUN_SCHEMA,
    )
    lake.run_log.append(
        counts_df.join(runs_df, list(MONTH_COLUMNS)).selectExpr(
            "run_id",
            "convert_timezone('UTC', localtimestamp()) AS run_date",
            "year AS source_year",
            "month AS source_month",
            "bronze_rows AS records_ingested",
            "silver_rows AS records_processed",
            "quarantine_rows AS records_quarantined",
            "fact_rows AS records_loaded",
            "run_status",
            "round(seconds, 2) AS processing_time_seconds",
        )
    )
