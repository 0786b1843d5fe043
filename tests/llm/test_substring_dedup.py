"""Tests for the run-length index and substring deduplication against brute-force references."""

import os
import random
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farehouse.llm import queries, substring_dedup
from farehouse.llm.fragments import split_into_fragments
from farehouse.llm.run_length_index import RunLengthIndex
from farehouse.llm.substring_dedup import remove_repeated_passages
from tests.compare import assert_same_rows
from tests.llm.brute_force import remove_duplicate_substrings
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    create_corpus_df,
    generate_text,
    read_docs,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 9, b"a" * 20]), max_size=12
).map(b"".join)


def collect_dedup_results(deduped_df):
    return [
        (*row[:2], [tuple(span) for span in row.removed], bytes(row.kept))
        for row in deduped_df.collect()
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(REPETITIVE_BYTES, min_size=1, max_size=5))
def test_matching_statistics_agree_with_naive_suffix_array(strings):
    index = RunLengthIndex(strings)
    text = index.text.tolist()
    suffixes = [string[i:] for string in strings for i in range(len(string) + 1)]
    suffix_array = sorted(range(len(text)), key=lambda position: text[position:])
    predecessors, lcp_lengths = index.matching_statistics()
    for prev_position, position in zip(suffix_array, suffix_array[1:]):
        assert predecessors[position] == prev_position
        assert lcp_lengths[position] == len(
            os.path.commonprefix([suffixes[prev_position], suffixes[position]])
        )


def test_duplicates_add_at_most_two_index_runs():
    passage = generate_text(1, 200).encode()
    assert (
        len(RunLengthIndex([passage] * 50).run_starts)
        <= len(RunLengthIndex([passage]).run_starts) + 2
    )


@settings(max_examples=300, deadline=None)
@given(REPETITIVE_BYTES.filter(lambda text: len(text) >= 12), st.integers(1, 12))
def test_identical_windows_have_same_anchor(text, anchor_bytes):
    anchors, covered_offsets = {}, []
    for start, end, anchor, is_periodic in zip(
        *split_into_fragments(text, 12, anchor_bytes)
    ):
        windows = [text[i : i + 12] for i in range(start, end)]
        covered_offsets += range(start, end)
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        assert len(windows) < 24 and (is_periodic or len(set(windows)) == len(windows))
    assert covered_offsets == list(range(len(text) - 11))


def test_stored_corpus_matches_brute_force(spark, medium_extract):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in remove_duplicate_substrings(
            read_docs(medium_extract), 100
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, medium_extract), expected)


def test_edge_cases_and_repeats_at_length_threshold_match_brute_force(spark):
    passage = generate_text(20, 60)
    boundary_texts = [
        f"<{passage}>",
        f"({passage[:99]})",
        f"[{passage[100:200]}]",
        passage[150:210],
        passage[210:],
        "é" * 80,
    ]
    docs = [
        *EDGE_CASE_DOCS,
        *(Doc(100 + i, text) for i, text in enumerate(boundary_texts)),
    ]
    assert_same_rows(
        collect_dedup_results(remove_repeated_passages(create_corpus_df(spark, docs))),
        remove_duplicate_substrings(docs, 100),
    )


@pytest.mark.parametrize("window_bytes", [3, 24])
def test_skewed_anchors_are_split_without_missing_duplicates(
    spark, monkeypatch, as_on_a_cluster, window_bytes
):
    monkeypatch.setattr(substring_dedup, "FRAGMENTS_PER_SHARD", 40)
    rng = random.Random(window_bytes)
    docs = [
        Doc(doc_id, "".join(rng.choices(["a common line", "x", "y", "xy" * 4], k=25)))
        for doc_id in range(60)
    ]
    deduped_df = remove_repeated_passages(
        create_corpus_df(spark, docs[::-1]), window_bytes, max_per_anchor=3
    )
    assert_same_rows(
        collect_dedup_results(deduped_df),
        remove_duplicate_substrings(docs, window_bytes),
    )


def test_empty_corpus(spark):
    assert remove_repeated_passages(create_corpus_df(spark, [])).collect() == []
