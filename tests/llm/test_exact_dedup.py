"""Tests for exact deduplication against the reference SQL."""

import pytest

from farehouse.llm import queries
from farehouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.compare import assert_same_rows
from tests.llm.brute_force import run_spec_sql
from tests.llm.corpora import EDGE_CASE_DOCS, Doc, as_docs, create_corpus_df


def test_stored_corpus_matches_reference_sql(spark, medium_extract):
    actual = queries.exact_duplicates(spark, medium_extract).toArrow()
    expected = run_spec_sql(
        queries.exact_duplicates, queries.documents(spark, medium_extract).toArrow()
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("hash_bits", [128, 4], ids=["full hash", "colliding hash"])
def test_edge_cases_and_hot_key_match_reference_sql(spark, as_on_a_cluster, hash_bits):
    duplicates = [Doc(100 + i, "same" + " " * (1 + i % 3) + "text") for i in range(60)]
    docs_df = create_corpus_df(
        spark,
        [*EDGE_CASE_DOCS, *duplicates, Doc(20, " same text"), Doc(21, "Same text")],
    )
    expected = run_spec_sql(
        queries.exact_duplicates, docs_df.toArrow().select(["doc_id", "text"])
    )
    assert_same_rows(
        find_exact_duplicates(docs_df, hash_bits).drop("text_key"), expected
    )


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    expected = [Doc(1, None), Doc(3, "a\tb"), Doc(3, "c"), Doc(None, "d")]
    duplicates = [
        Doc(2, ""),
        Doc(3, "a\tb"),
        Doc(4, "a b"),
        Doc(None, "c"),
        Doc(None, "d"),
    ]
    assert_same_rows(
        as_docs(drop_exact_duplicates(create_corpus_df(spark, duplicates + expected))),
        expected,
    )


def test_empty_corpus(spark):
    assert find_exact_duplicates(create_corpus_df(spark, [])).collect() == []


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    docs_df = spark.sql(
        "SELECT * FROM VALUES (1, string(X'61FF')), (2, 'a\ufffd') AS corrupted_on_purpose(doc_id, text)"
    )
    assert_same_rows(
        find_exact_duplicates(docs_df).select("doc_id", "keep_id"), [(1, 1), (2, 1)]
    )
