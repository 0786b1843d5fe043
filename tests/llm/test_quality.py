"""Tests for quality metrics against the reference SQL, and for filtering policies and rule ablations."""

from pathlib import Path

import pytest

from farehouse.llm import queries
from farehouse.llm.quality import (
    BASE_POLICY,
    PROSE_POLICY,
    RULES,
    Policy,
    ablate,
    apply_policy,
    compute_quality_metrics,
)
from tests.compare import assert_same_rows
from tests.llm.brute_force import run_spec_sql
from tests.llm.corpora import EDGE_CASE_DOCS, Doc, create_corpus_df, generate_text

# Synthetic texts that each violate one rule.
LOW_QUALITY_TEXTS = {
    "few_words": generate_text(1, 9),
    "repeated_passages": f"{generate_text(2, 6)} {generate_text(3, 30)} {generate_text(2, 6)}",
    "symbols": generate_text(4, 30).replace(" ", " | "),
    "repeated_lines": "\nreturn to the overview\n".join(
        generate_text(50 + i, 6) for i in range(6)
    ),
    "word_length": " ".join(generate_text(i, 6).replace(" ", "") for i in range(12)),
    "few_letters": " ".join(str(number) for number in range(1000, 1020)),
    "capitals": generate_text(6, 30).upper(),
    "stutter": " ".join(f"{word} {word}" for word in generate_text(8, 10).split()),
}
DOCS = [
    Doc(100 + i, text)
    for i, text in enumerate([*LOW_QUALITY_TEXTS.values(), generate_text(7, 30)])
]


@pytest.fixture(scope="module")
def ledger(spark):
    return compute_quality_metrics(create_corpus_df(spark, [*EDGE_CASE_DOCS, *DOCS]))


def test_stored_corpus_matches_reference_sql_and_quality_labels(spark, medium_extract):
    quality_df = queries.quality_verdicts(spark, medium_extract)
    actual = quality_df.toArrow()
    expected = run_spec_sql(
        queries.quality_verdicts, queries.documents(spark, medium_extract).toArrow()
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)

    labelled_df = quality_df.join(
        spark.read.parquet(str(Path(medium_extract, "labels.parquet"))), "doc_id"
    )
    assert (
        labelled_df.where("NOT base_failed")
        .selectExpr("avg(int(kept = (quality = 1)))")
        .first()[0]
        > 0.95
    )


def test_edge_cases_match_reference_sql(spark, ledger):
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "failure_bits",
    ]
    docs = (
        create_corpus_df(spark, [*EDGE_CASE_DOCS, *DOCS])
        .toArrow()
        .select(["doc_id", "text"])
    )
    assert_same_rows(
        ledger.select(columns),
        run_spec_sql(queries.quality_verdicts, docs).select(columns),
    )


@pytest.mark.parametrize("policy", [BASE_POLICY, PROSE_POLICY])
def test_policy_applies_only_configured_rules(ledger, policy):
    results = (
        apply_policy(ledger, policy)
        .where("doc_id BETWEEN 100 AND 200")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.failed_rules for row in results] == [
        [rule] * (rule in policy.rules) for rule in [*LOW_QUALITY_TEXTS, None]
    ]
    assert all(
        row.kept == (not row.failed_rules) and row.policy_version == policy.version
        for row in results
    )


@pytest.mark.parametrize("policy", [BASE_POLICY, PROSE_POLICY])
def test_ablation_matches_applying_modified_policy(ledger, policy):
    failures = [
        set(row.failed_rules)
        for row in apply_policy(ledger, Policy(0, tuple(RULES))).collect()
    ]
    ablations = ablate(ledger, policy).collect()
    assert {row.rule for row in ablations} == set(RULES)
    for row in ablations:
        other_failures = [
            failed_rules - {row.rule}
            for failed_rules in failures
            if row.rule in failed_rules
        ]
        assert row.docs_failing == len(other_failures)
        assert row.docs_kept_without == sum(
            not failed_rules & set(policy.rules) - {row.rule}
            for failed_rules in failures
        )
        assert row.docs_kept_with == sum(
            not failed_rules & {*policy.rules, row.rule} for failed_rules in failures
        )
        for bitmask, rules in [
            (row.co_failures, set.union(*other_failures)),
            (row.implied_failures, set.intersection(*other_failures)),
        ]:
            assert {
                rule for bit, rule in enumerate(RULES) if bitmask >> bit & 1
            } == rules


def test_empty_corpus(spark):
    metrics_df = compute_quality_metrics(create_corpus_df(spark, []))
    assert apply_policy(metrics_df).isEmpty() and ablate(metrics_df).isEmpty()


def test_policy_rejects_unknown_rule():
    with pytest.raises(ValueError, match="Unknown rules"):
        Policy(3, ("taste",))
