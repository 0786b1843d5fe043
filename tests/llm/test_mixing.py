"""Tests for source mixing: target sizes, full epochs and weighted sampling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from farehouse.llm import queries
from farehouse.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.compare import assert_same_rows
from tests.llm.brute_force import mix_targets, words
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    as_docs,
    create_corpus_df,
    generate_text,
    read_docs,
)


def assert_meets_targets(plan, docs):
    assert_same_rows(
        [row[:2] for row in plan], [(doc.doc_id, len(words(doc.text))) for doc in docs]
    )
    for source, target in mix_targets(docs).items():
        rows = [row for row in plan if row.source == source]
        assert [row.target for row in rows] == pytest.approx([target] * len(rows))
        assert {row.source_size for row in rows} == {sum(row.size for row in rows)}
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        copy_counts = {row.copies for row in rows}
        assert max(copy_counts) <= min(min(copy_counts) + 1, 3)


def test_stored_corpus_meets_targets(spark, medium_extract):
    assert_meets_targets(
        queries.source_mix(spark, medium_extract).collect(), read_docs(medium_extract)
    )


def test_edge_case_mix_matches_plan_regardless_of_partitioning(spark, as_on_a_cluster):
    docs = [
        *EDGE_CASE_DOCS,
        Doc(50, "", source="wordless"),
        *(Doc(100 + i, generate_text(i, 500)) for i in range(60)),
    ]
    plan = plan_mix(create_corpus_df(spark, docs), queries.MIX_CONFIG).collect()
    mixed_docs = as_docs(
        mix_sources(create_corpus_df(spark, docs[::-1]).coalesce(1), queries.MIX_CONFIG)
    )

    assert_meets_targets(plan, docs)
    assert set(mixed_docs) <= set(docs)
    assert Counter(doc.doc_id for doc in mixed_docs) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )


def test_sampling_is_weighted_by_quality_and_excludes_unlisted_sources(spark):
    docs = [Doc(doc_id, "good" if doc_id % 2 else "poor") for doc_id in range(8000)] + [
        Doc(-1, "x", source="other")
    ]
    config = MixConfig(
        {"web": 1},
        volume=0.05,
        quality=lambda text: F.when(text == "good", 4).otherwise(1),
    )
    sampled_ids = [
        row.doc_id
        for row in plan_mix(create_corpus_df(spark, docs), config)
        .where("copies > 0")
        .collect()
    ]

    assert len(sampled_ids) == 400 and -1 not in sampled_ids
    assert sum(doc_id % 2 for doc_id in sampled_ids) / len(
        sampled_ids
    ) == pytest.approx(0.79, abs=0.06)


def test_infeasible_volume_caps_every_source_at_max_epochs(spark):
    docs = [Doc(1, "a b", source="x"), Doc(2, "c d e", source=None)]
    plan_df = plan_mix(
        create_corpus_df(spark, docs), MixConfig({"x": 1, None: 9}, volume=10)
    )
    assert_same_rows(
        plan_df.select("doc_id", "target", "taken"), [(1, 6.0, 6), (2, 9.0, 9)]
    )


def test_empty_corpus(spark):
    assert plan_mix(create_corpus_df(spark, []), queries.MIX_CONFIG).collect() == []


@pytest.mark.parametrize("weights", [(), (1, -1)])
def test_config_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixConfig(weights)
