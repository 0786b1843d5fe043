"""Anomaly scoring for valid trips, to detect data quality issues that the validation rules miss.

Each signal is a metric that is stable across normal trips on the same tariff. Its baseline and spread
are estimated from quantiles, which are robust to outliers.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.columns import aliased_exprs
from farehouse.operators.fan_in import coalesce_for_fan_in
from farehouse.operators.lookups import broadcast_if_small
from farehouse.sources.scratch import materialize


class Signal(NamedTuple):
    expression: str
    min_spread: float


# Flat fares and cash tips have near-zero variance; `min_spread` keeps a few cents from scoring as an outlier.
SIGNALS = {
    "speed": Signal("ln(trip_distance + 0.5) - ln(trip_duration_minutes + 2)", 0.2),
    "fare_for_distance": Signal("ln(fare_amount + 1) - ln(trip_distance + 1)", 0.2),
    "fare_for_duration": Signal(
        "ln(fare_amount + 1) - ln(trip_duration_minutes + 2)", 0.2
    ),
    "tip_share": Signal("coalesce(tip_amount, 0) / (fare_amount + 5)", 0.15),
    "surcharges": Signal(
        "coalesce(total_amount - fare_amount - coalesce(tip_amount, 0) - coalesce(tolls_amount, 0), 0)",
        2,
    ),
}

# Tariffs with their own baseline. All other trips are pooled, so a rare rate code cannot mask its own anomalies.
TARIFFS = {1: "metered", 2: "flat", 3: "out of town", 4: "out of town"}

ANOMALY_THRESHOLD = 6
NON_FINITE_SCORE = 1000

# Distance between the 10th and 90th percentiles of a normal distribution, in standard deviations.
_INTERDECILE_RANGE_STDDEVS = 2.563


def _with_signals(fact: DataFrame) -> DataFrame:
    tariff_cases = " ".join(
        f"WHEN {code} THEN '{name}'" for code, name in TARIFFS.items()
    )
    expressions = {name: signal.expression for name, signal in SIGNALS.items()}
    return fact.select(
        "*",
        *aliased_exprs(
            tariff=f"CASE rate_code_id {tariff_cases} ELSE 'other' END", **expressions
        ),
    )


def compute_signal_baselines(fact: DataFrame) -> DataFrame:
    """Compute the 10th, 50th and 90th percentiles of each signal's finite values per tariff, as `usual_<signal>`."""
    quantiles = {
        f"usual_{name}": f"percentile_approx(if(abs({name}) < double('inf'), {name}, NULL), array(.1, .5, .9), 1000)"
        for name in SIGNALS
    }
    return materialize(
        coalesce_for_fan_in(_with_signals(fact))
        .groupBy("tariff")
        .agg(*aliased_exprs(**quantiles)),
        "norms",
    )


def score_trips(fact: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return each trip with its `anomaly_score`, the largest absolute robust z-score across its signals.

    `main_signal` gives the top-scoring signal and its direction (e.g. `speed_low`), which suggests a
    validation rule that would catch the trip. Non-finite signals score `NON_FINITE_SCORE`.
    """

    def build_score_sql(name: str, signal: Signal) -> str:
        spread = f"greatest((usual_{name}[2] - usual_{name}[0]) / {_INTERDECILE_RANGE_STDDEVS}, {signal.min_spread})"
        z_score = f"abs({name} - usual_{name}[1]) / {spread}"
        score = f"if({z_score} < double('inf'), {z_score}, {NON_FINITE_SCORE})"
        return f"struct({score} AS score, if({name} < usual_{name}[1], '{name}_low', '{name}_high') AS signal)"

    top_signal = F.greatest(
        *(F.expr(build_score_sql(name, signal)) for name, signal in SIGNALS.items())
    )
    return (
        _with_signals(fact)
        .join(broadcast_if_small(baselines), "tariff", "left")
        .withColumn("oddest", top_signal)
        .selectExpr(
            "trip_id",
            "tariff",
            "trip_distance",
            "fare_amount",
            "trip_duration_minutes",
            "oddest.score AS anomaly_score",
            "oddest.signal AS main_signal",
            f"oddest.score > {ANOMALY_THRESHOLD} AS is_anomaly",
        )
    )
