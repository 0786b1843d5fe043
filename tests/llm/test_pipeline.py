"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter
from hashlib import sha256

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from farehouse.llm.piece_model import read_model_file
from tests.compare import assert_same_rows
from tests.llm.brute_force import words
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    SYLLABLES,
    Doc,
    as_docs,
    create_corpus_df,
    generate_text,
    read_docs,
)


def run_pipeline_stages(spark, docs):
    """Run the stages in order and return their outputs keyed by stage name."""
    *upstream_stages, (final_name, final_stage) = corpus_pipeline.STAGES
    results = {}
    for name, stage in upstream_stages:
        results[name] = docs = as_docs(stage(spark, create_corpus_df(spark, docs), ""))
    return {
        **results,
        final_name: final_stage(spark, create_corpus_df(spark, docs), "").collect(),
    }


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(spark):
    languages = list(SYLLABLES) * 20
    clean_docs = [
        Doc(100 + i, generate_text(100 + i, 1500, lang), lang, f"source {i % 4}")
        for i, lang in enumerate(languages)
    ]
    non_alpha_doc = Doc(200, "404")
    duplicate = clean_docs[0]._replace(doc_id=201)
    near_duplicate = Doc(202, f"{clean_docs[3].text} th")

    results = run_pipeline_stages(
        spark, [*EDGE_CASE_DOCS, *clean_docs, non_alpha_doc, duplicate, near_duplicate]
    )

    for name, remaining_duplicates in [
        ("language_id", {duplicate, near_duplicate}),
        ("exact_dedup", {near_duplicate}),
        ("near_dedup", set()),
    ]:
        assert (
            set(results[name]) - set(EDGE_CASE_DOCS)
            == set(clean_docs) | remaining_duplicates
        )
    assert len(set(results["exact_dedup"])) == len(results["exact_dedup"])
    assert (
        set(results["mix"]) < set(results["near_dedup"])
        and max(Counter(results["mix"]).values()) == 3
    )
    assert_same_rows(
        [row[:1] for row in results["tokenize"]], [doc[:1] for doc in results["mix"]]
    )


def test_tokenize_stage_decodes_token_ids_for_every_row(spark):
    tokenizer = SentencePieceProcessor(model_proto=read_model_file())
    encoded = [(doc.doc_id, tokenizer.encode(doc.text or "")) for doc in EDGE_CASE_DOCS]
    expected = [
        (doc_id, ids, len(ids), sha256(tokenizer.decode(ids).encode()).hexdigest())
        for doc_id, ids in encoded
    ]

    actual_df = corpus_pipeline.tokenize(
        spark, create_corpus_df(spark, EDGE_CASE_DOCS), ""
    )

    assert_same_rows(
        actual_df.select("doc_id", "ids", "n_tokens", "decoded_sha256"), expected
    )


def test_every_stage_handles_empty_corpus(spark):
    assert list(run_pipeline_stages(spark, []).values()) == [[]] * 5


def test_tokenizes_stored_corpus_end_to_end(spark, small_extract):
    texts = {doc.doc_id: doc.text for doc in read_docs(small_extract)}
    tokenizer = SentencePieceProcessor(model_proto=read_model_file())
    rows = corpus_pipeline.run(spark, small_extract).collect()

    assert len(rows) > len(texts) / 2
    assert all(row.ids == tokenizer.encode(texts[row.doc_id]) for row in rows)
    assert len({tuple(words(texts[row.doc_id])) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
