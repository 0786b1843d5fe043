"""Test ranking, median, interval and graph operators against brute-force results on random, skewed data."""

import random
from collections import defaultdict
from datetime import datetime, time, timedelta
from math import inf, isnan, nan

import numpy as np
import pytest

from farehouse.operators.graph import link_components, page_rank
from farehouse.operators.intervals import daily_peak_overlap
from farehouse.operators.ranking import compute_lower_medians, top_n_per_group
from farehouse.sources.literals import create_literal_df
from farehouse.sources.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP_NTZ, columns
from tests import brute_force
from tests.compare import assert_same_rows


@pytest.mark.parametrize("count", [2, 1200])
def test_top_n_per_group_handles_skewed_and_null_keys(spark, count):
    df = spark.range(5000).selectExpr("if(id < 3, NULL, 'hot') AS name", "id")
    groups = {None: range(3), "hot": range(3, 5000)}
    expected = [
        (name, key, rank)
        for name, keys in groups.items()
        for rank, key in enumerate(keys[:count], 1)
    ]
    assert_same_rows(top_n_per_group(df, ["name"], ["id"], count, "rank"), expected)


@pytest.mark.parametrize("max_sorted", [10_000, 3])
def test_medians_are_exact_even_when_group_exceeds_sort_limit(spark, max_sorted):
    rng = random.Random(1)
    groups = {
        "hot": [rng.lognormvariate(0, 3) for _ in range(2000)],
        "ties": [float(rng.randrange(3)) for _ in range(501)],
        "extremes": [-inf, -1e308, 1e308, inf, nan, *(rng.random() for _ in range(20))],
        "mostly nan": [nan] * 5 + [1.0, None],
        "pair": [2.0, 1.0],
    }
    rows = [
        (name, value) for name, group_values in groups.items() for value in group_values
    ]
    expected = []
    for name, group_values in groups.items():
        sorted_values = sorted(
            (value for value in group_values if value is not None),
            key=lambda value: (isnan(value), value),
        )
        expected.append(
            (name, len(sorted_values), sorted_values[(len(sorted_values) - 1) // 2])
        )

    medians_df = compute_lower_medians(
        create_literal_df(spark, rows, columns(name=STRING, x=DOUBLE)),
        ["name"],
        "x",
        max_sorted,
    )
    assert_same_rows(medians_df, expected)


@pytest.mark.parametrize(
    "unit", [timedelta(hours=3), timedelta(seconds=7), timedelta(microseconds=1)]
)
def test_daily_peak_overlap_matches_brute_force(spark, unit):
    rng = random.Random(2)
    starts = [datetime(2026, 3, 8) + rng.randrange(-40, 40) * unit for _ in range(200)]
    intervals = [
        (start, start + rng.choice([1, 1, 2, 5, 30]) * unit)
        for start in starts + starts[:1] * 100
    ]
    expected = []
    for day in {start.date() for start in starts}:
        starts_on_day = [start for start, _ in intervals if start.date() == day]
        overlaps = {
            ts: sum(a <= ts < b for a, b in intervals)
            for ts in sorted([datetime.combine(day, time()), *starts_on_day])
        }
        expected.append(
            (
                day,
                len(starts_on_day),
                max(overlaps.values()),
                max(overlaps, key=overlaps.get),
            )
        )

    intervals_df = create_literal_df(
        spark, intervals, columns(a=TIMESTAMP_NTZ, b=TIMESTAMP_NTZ)
    )
    assert_same_rows(daily_peak_overlap(intervals_df, "a", "b"), expected)


@pytest.mark.parametrize("iterations", [0, 1, 9])
def test_page_rank_matches_power_iteration(spark, iterations):
    weights = np.random.default_rng(3).integers(0, 4, (12, 12))
    weights[:3], weights[:, 0], weights[5, 5] = 0, 0, 1000
    edges = [
        (source, target, weight)
        for (source, target), weight in np.ndenumerate(weights)
        if weight
    ]

    ranks_df = page_rank(
        spark.range(len(weights)).toDF("node"),
        create_literal_df(
            spark, edges, columns(source=BIGINT, target=BIGINT, weight=BIGINT)
        ),
        iterations,
        damping=0.85,
    )
    assert_same_rows(
        ranks_df, enumerate(brute_force.page_rank(weights, iterations, 0.85).tolist())
    )


def test_connected_components_of_chain_cycle_star_and_isolated_node(spark):
    nodes = random.Random(4).sample(range(1000), 81)
    chain = nodes[:40]
    cycle = nodes[40:53]
    star = nodes[53:80]
    isolated = nodes[80:]
    edges = [
        *zip(chain, [*chain[1:], None]),
        *zip(cycle, [*cycle[1:], cycle[4]]),
        *((node, star[node == star[0]]) for node in star),
        (isolated[0], None),
    ]

    components = defaultdict(set)
    for node, component in link_components(
        create_literal_df(spark, edges, columns(node=BIGINT, target=BIGINT))
    ).collect():
        components[component].add(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, (chain, cycle, star, isolated))
    )
