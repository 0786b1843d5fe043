"""Tests for the skew joins, running totals and connected components shared by the operators."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from farehouse.llm.components import connected_components, compute_star_edges
from farehouse.llm.skew import attach, running_total
from farehouse.llm.tasks import map_batches, map_rows
from farehouse.sources.scratch import temporary_tables
from tests.compare import assert_same_rows, values
from tests.llm import brute_force


@pytest.fixture
def store(spark):
    with temporary_tables(spark, "test") as store:
        yield store


def test_skewed_null_key_is_joined_and_spread_across_partitions(
    spark, store, as_on_a_cluster
):
    df = spark.range(3000).selectExpr("id", "if(id < 2900, NULL, id) AS key")
    joined_df = attach(
        df, store(df.groupBy("key").count()), ["key"], weight="count", spread=["id"]
    )
    rows = joined_df.select("id", "count", F.spark_partition_id()).collect()

    assert sorted(row[:2] for row in rows) == [
        (i, 2900 if i < 2900 else 1) for i in range(3000)
    ]
    assert max(Counter(row[2] for row in rows).values()) < 2700


def test_running_total_accumulates_across_partitions(spark, store, as_on_a_cluster):
    df = spark.range(100).selectExpr("id", "if(id < 90, NULL, 'small') AS name")
    totals_df = running_total(df, ["name"], ["id"], "id", store).select("id", "before")
    assert_same_rows(
        totals_df, [(i, sum(range(0 if i < 90 else 90, i))) for i in range(100)]
    )


@given(st.lists(st.tuples(st.integers(-9, 9), st.integers(-9, 9))))
def test_star_edges_point_to_smallest_node_in_component(edges):
    roots = brute_force.components(
        sum(edges, ()), lambda a, b: (a, b) in edges or (b, a) in edges
    )
    star_edges = compute_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(*star_edges)) == {
        node: root for node, root in roots.items() if node != root
    }


def test_connected_components_of_shuffled_chain_and_star_graph(
    spark, store, as_on_a_cluster
):
    chain = random.Random(1).sample(range(-10, 30), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
        (150, 500),
    ]
    components_df = connected_components(spark.createDataFrame(edges), store)
    assert_same_rows(
        components_df,
        [
            *((node, -10) for node in range(-9, 30)),
            *((node, 100) for node in (*range(101, 200), 500)),
        ],
    )


def test_task_retry_does_not_drop_or_duplicate_rows(spark, store):
    def fail_on_first_attempt(row_id):
        if row_id == 7 and TaskContext.get().attemptNumber() == 0:
            raise OSError("The machine is gone.")
        yield (row_id,)

    assert values(
        store(map_rows(spark.range(20), fail_on_first_attempt, "id long")), "id"
    ) == list(range(20))


def test_map_batches_limits_batch_size_for_long_texts(spark):
    df = spark.range(40, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 1000000) AS text"
    )
    batch_sizes = values(
        map_batches(df, lambda batch: [[batch.num_rows]], "n_rows long"), "n_rows"
    )
    assert sum(batch_sizes) == 40 and max(batch_sizes) <= 9
