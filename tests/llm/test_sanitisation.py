"""Tests for detecting and redacting PII and quasi-identifiers. All names, addresses and numbers are synthetic."""

from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from farehouse.llm import queries
from farehouse.llm.identifiers import find_identifiers
from farehouse.llm.sanitisation import sanitise
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    create_corpus_df,
    generate_text,
    read_docs,
)

PII_FRAGMENTS = [
    *"@@..+- ()a_😀\n017",
    "255",
    "256",
    "0001",
    "1.2.",
    "b.c",
    "4111 1111 ",
    "4111111111111111",
    "+1 555 0100 22",
]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=25).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert find_identifiers(text) == brute_force.find_identifier_spans(text)


def test_long_near_matches_do_not_cause_catastrophic_backtracking():
    for fragment in ("a", "7", "a@", "@a", "7 ", "+7"):
        assert find_identifiers(fragment * 300_000) == []
    assert find_identifiers("9" * 300_000 + ".1.1.1") == []


def test_stored_corpus_spans_match_reference_and_clean_texts_are_unchanged(
    spark, medium_extract
):
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data(spark, medium_extract).collect()
    }
    for doc in read_docs(medium_extract):
        row, spans = rows_by_id.pop(doc.doc_id), brute_force.find_identifier_spans(
            doc.text
        )
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row.base_sha256 == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("term")
        ] == formatted_spans
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert bool(spans) != (
            row.sanitised_sha256 == sha256(doc.text.encode()).hexdigest()
        )
    assert not rows_by_id


def test_generalises_or_redacts_quasi_identifiers_and_keeps_common_terms(
    spark, as_on_a_cluster
):
    clean_texts = [f"write the mail {generate_text(i, 12)}" for i in range(200)]
    pii_texts = [
        f"Zwicky of Marlowe{'!' * i} write the Z.W@example.org" for i in range(4)
    ]
    duplicate_texts = ["Quentin has +1 (202) 555-0100"] * 5
    docs = [
        Doc(doc_id, text)
        for doc_id, text in enumerate(clean_texts + pii_texts + duplicate_texts)
    ]

    actual = [
        row.text
        for row in sanitise(create_corpus_df(spark, docs)).orderBy("doc_id").collect()
    ]

    assert actual[:200] == clean_texts
    assert actual[200:204] == [
        f"[REDACTED] of Ma*{'!' * i} write the [EMAIL]" for i in range(4)
    ]
    assert actual[204:] == ["[REDACTED] ha* [PHONE]"] * 5


def test_redacts_name_cooccurring_with_identifier_in_single_document(spark):
    clean_texts = [f"write the mail {generate_text(i, 12)}" for i in range(200)]
    docs = [
        Doc(doc_id, text)
        for doc_id, text in enumerate(
            [*clean_texts, "write Zwicky the mail Z.W@example.org"]
        )
    ]

    actual = [
        row.text
        for row in sanitise(create_corpus_df(spark, docs)).orderBy("doc_id").collect()
    ]

    assert actual == [*clean_texts, "write [REDACTED] the mail [EMAIL]"]


def test_redacts_name_regardless_of_distance_from_identifier(spark, as_on_a_cluster):
    filler = "write the mail " * 20
    clean_texts = [f"{filler}{generate_text(i, 12)}" for i in range(200)]
    always_distant_texts = [
        f"Zwicky {filler}{'!' * i} Z.W@example.org 10.0.0.1" for i in range(4)
    ]
    once_adjacent_texts = [
        "Quentin +1 202 555 0100",
        *(f"+1 (202) 555-0100 {filler * i}Quentin" for i in range(1, 5)),
    ]
    docs = [
        Doc(doc_id, text)
        for doc_id, text in enumerate(
            [*clean_texts, "Zwicky", *always_distant_texts, *once_adjacent_texts]
        )
    ]

    actual = [
        row.text
        for row in sanitise(create_corpus_df(spark, docs)).orderBy("doc_id").collect()
    ]

    assert actual[:201] == [*clean_texts, "Zwicky"]
    assert actual[201:205] == [
        f"[REDACTED] {filler}{'!' * i} [EMAIL] [IP]" for i in range(4)
    ]
    assert actual[205:] == [
        "[REDACTED] [PHONE]",
        *(f"[PHONE] {filler * i}[REDACTED]" for i in range(1, 5)),
    ]


def test_keeps_term_exactly_at_disclosure_threshold(spark):
    text_expr = "CASE WHEN id = 0 THEN 'Zwicky Z.W@example.org' WHEN id < 10 THEN 'Zwicky' END AS text"
    docs_df = spark.range(10_000).selectExpr("id AS doc_id", text_expr)
    assert sanitise(docs_df).where("doc_id = 0").first().text == "Zwicky [EMAIL]"


def test_preserves_edge_cases_and_fully_masks_overlapping_identifiers(spark):
    overlapping_doc = Doc(None, "😀 +10.20.30.40 555 0100, 10.0.0.1@example.org")
    actual_df = sanitise(
        create_corpus_df(spark, [*EDGE_CASE_DOCS, overlapping_doc])
    ).selectExpr("doc_id", "spans.kind", "spans.start", "text")
    masked_row = (
        None,
        ["phone", "ip", "email", "ip"],
        [2, 3, 25, 25],
        "😀 [PHONE], [EMAIL]",
    )
    assert_same_rows(
        actual_df,
        [*((doc.doc_id, [], [], doc.text or "") for doc in EDGE_CASE_DOCS), masked_row],
    )


def test_identifier_in_every_document_yields_no_quasi_identifiers(spark):
    docs = [Doc(doc_id, f"Helpdesk {doc_id} help@example.org") for doc_id in range(4)]
    assert (
        sanitise(create_corpus_df(spark, docs))
        .where("text NOT LIKE 'Helpdesk _ [EMAIL]'")
        .isEmpty()
    )


def test_empty_corpus(spark):
    assert sanitise(create_corpus_df(spark, [])).collect() == []
