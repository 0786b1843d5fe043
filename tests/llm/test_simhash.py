"""Tests for SimHash and multi-index hashing against a brute-force all-pairs comparison."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from farehouse.llm import queries
from farehouse.llm.components import compute_star_edges
from farehouse.llm.hamming import choose_segments, split_into_segments, hamming_links
from farehouse.llm.simhash import drop_near_duplicates, find_near_duplicates
from farehouse.sources.scratch import temporary_tables
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    as_docs,
    create_corpus_df,
    generate_text,
    read_docs,
    table,
)


def is_near(a, b):
    return ((a ^ b) % 2**64).bit_count() <= 4


def assert_matches_all_pairs(actual_df, docs):
    fingerprints = [brute_force.simhash(doc.text) for doc in docs]
    roots = brute_force.components(fingerprints, is_near)
    min_doc_ids = {}
    for doc, fingerprint in sorted(
        zip(docs, fingerprints),
        key=lambda pair: (pair[0].doc_id is None, pair[0].doc_id or 0),
    ):
        min_doc_ids.setdefault(roots[fingerprint], doc.doc_id)
    expected = [
        (doc.doc_id, f"{fingerprint:016x}", min_doc_ids[roots[fingerprint]])
        for doc, fingerprint in zip(docs, fingerprints)
    ]
    assert_same_rows(
        actual_df.select("doc_id", "fingerprint", "component_id"), expected
    )
    assert_same_rows(
        actual_df.where("kept").select("doc_id"),
        [(doc_id,) for doc_id in min_doc_ids.values()],
    )


def test_stored_corpus_matches_brute_force(spark, medium_extract):
    assert_matches_all_pairs(
        queries.near_duplicates(spark, medium_extract), read_docs(medium_extract)
    )


def test_edge_cases_and_near_duplicate_cluster_match_brute_force(
    spark, as_on_a_cluster
):
    docs = [
        *EDGE_CASE_DOCS,
        *(
            Doc(100 + i, f"{generate_text(9, 300)} {generate_text(i, 4)}")
            for i in range(80)
        ),
    ]
    assert_matches_all_pairs(find_near_duplicates(create_corpus_df(spark, docs)), docs)


@pytest.mark.parametrize("n_segments", [2, 3, 5])
def test_components_are_independent_of_segment_count_despite_bucket_overflow(
    spark, n_segments
):
    rng = random.Random(n_segments)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    for _ in range(400):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    nodes = {fingerprint - 2**63 for fingerprint in fingerprints}
    with temporary_tables(spark, "test") as store:
        nodes_df = store(
            table(spark, [(node,) for node in nodes], "value long").selectExpr(
                "value AS node"
            )
        )
        edges = hamming_links(
            nodes_df, 4, store, split_into_segments(n_segments, 4), block_size=4
        ).toArrow()

    roots = dict(zip(*compute_star_edges(edges[0].to_numpy(), edges[1].to_numpy())))
    assert {node: roots.get(node, node) for node in nodes} == brute_force.components(
        nodes, is_near
    )
    assert edges.num_rows < 3 * len(nodes)


@given(st.sets(st.integers(0, 63), max_size=6), st.sampled_from([1, 10**6, 10**11]))
def test_segment_radii_cover_all_pairs_within_hamming_distance(
    differing_bits, n_fingerprints
):
    segments = choose_segments(n_fingerprints, len(differing_bits))
    assert any(
        sum(0 <= bit - shift < width for bit in differing_bits) <= radius
        for shift, width, radius in segments
    )


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(1, 2000)
    expected = [Doc(1, None), Doc(3, text), Doc(None, generate_text(2, 50))]
    duplicates = [
        Doc(2, " "),
        Doc(3, text),
        Doc(4, f"{text.upper()} more"),
        Doc(None, text),
    ]
    assert_same_rows(
        as_docs(drop_near_duplicates(create_corpus_df(spark, duplicates + expected))),
        expected,
    )


def test_empty_corpus(spark):
    assert find_near_duplicates(create_corpus_df(spark, [])).collect() == []
