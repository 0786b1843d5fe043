"""Tests for language identification on held-out documents."""

from zlib import crc32

import numpy as np
import pytest

from farehouse.llm import queries
from farehouse.llm.language_id import (
    LanguageModel,
    drop_unidentified,
    fit_language_model,
    identify_languages,
    make_codewords,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    SYLLABLES,
    Doc,
    as_docs,
    create_corpus_df,
    generate_text,
    read_docs,
)

TRAINING = [
    Doc(doc_id, generate_text(doc_id, 40, lang), lang)
    for doc_id in range(100, 130)
    for lang in SYLLABLES
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(create_corpus_df(spark, TRAINING + EDGE_CASE_DOCS))


def test_held_out_accuracy_on_stored_corpus(spark, medium_extract):
    labels = {doc.doc_id: doc.lang for doc in read_docs(medium_extract)}
    predictions = queries.document_languages(spark, medium_extract).collect()

    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )
    assert np.mean([row.ambiguous for row in predictions]) < 0.01


def test_only_texts_without_letters_are_undetermined_and_dropped(
    spark, model, as_on_a_cluster
):
    non_alpha_docs = [
        doc for doc in EDGE_CASE_DOCS if not any(map(str.isalpha, doc.text or ""))
    ]
    identifiable_docs = [
        doc for doc in EDGE_CASE_DOCS if len(set((doc.text or "").split())) > 20
    ]
    predictions_df = identify_languages(
        create_corpus_df(spark, EDGE_CASE_DOCS), model
    ).drop("text_key")

    assert_same_rows(
        predictions_df.where("lang_pred = 'und'"),
        [(doc.doc_id, "und", 0.0, True) for doc in non_alpha_docs],
    )
    assert_same_rows(
        as_docs(
            drop_unidentified(
                create_corpus_df(spark, non_alpha_docs + identifiable_docs), model
            )
        ),
        identifiable_docs,
    )


def test_prediction_uses_full_text_and_even_language_mix_is_ambiguous(model):
    predictions = [
        model.predict(
            f"{generate_text(1, 300, 'en')} {generate_text(2, n_words, 'de')}"
        )
        for n_words in range(0, 1500, 2)
    ]
    assert (predictions[0][0], predictions[-1][0]) == ("en", "de")
    assert min(margin for _, _, margin in predictions) < 0.1


def test_corrects_codeword_bit_errors(model):
    codewords = make_codewords(5, np.random.default_rng(1))
    corrupted_codeword = codewords[3] * np.where(
        np.arange(codewords.shape[1]) < 3, -1, 1
    )
    weights = np.outer(corrupted_codeword, np.ones(model.weights.shape[1]))
    assert (
        LanguageModel(
            list("abcde"), codewords, np.ones_like(codewords), weights
        ).predict("text")[0]
        == "d"
    )


@pytest.mark.parametrize("n_languages", [2, 4, 7, 40])
def test_codewords_meet_minimum_hamming_distance(n_languages):
    codewords = make_codewords(n_languages, np.random.default_rng(1))
    distances = (codewords[:, None] != codewords).mean(axis=2)[
        np.triu_indices(n_languages, 1)
    ]
    assert distances.min() >= 0.25


def test_training_sample_is_balanced_and_independent_of_row_order_and_duplicates(
    spark, as_on_a_cluster
):
    docs = [
        *(Doc(doc_id, generate_text(doc_id, 20)) for doc_id in range(500)),
        *TRAINING[1:18:3],
    ]
    first_model, second_model = (
        fit_language_model(create_corpus_df(spark, rows), 12)
        for rows in (docs, docs[::-1] + docs[:1] * 50)
    )
    assert first_model.languages == ["de", "en"] and np.array_equal(
        first_model.weights, second_model.weights
    )


@pytest.mark.parametrize(
    ("docs", "prediction"), [([], ("und", 0, 0)), ([Doc(1, "only")], ("en", 1, 1))]
)
def test_model_trained_on_zero_or_one_language(spark, docs, prediction):
    model = fit_language_model(create_corpus_df(spark, docs))
    assert model.predict("anything") == prediction
    assert identify_languages(create_corpus_df(spark, docs), model).count() == len(docs)
    assert as_docs(
        drop_unidentified(
            create_corpus_df(spark, [Doc(1, "word"), Doc(2, None)]), model
        )
    ) == [Doc(1, "word")]
