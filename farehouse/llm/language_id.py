"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit has a logistic classifier over hashed character n-grams. A text is
assigned to the codeword with the lowest loss, weighting each bit by its training accuracy for that language
(loss-weighted decoding; Escalera et al., 2010).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from math import ceil, log2

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from farehouse.llm.adam import Adam
from farehouse.llm.corpus import (
    DOCUMENT_KEY,
    alias_unused_columns,
    text_key,
    select_texts,
    valid_utf8_text,
)
from farehouse.llm.skew import attach
from farehouse.llm.tasks import map_rows
from farehouse.operators.fan_in import coalesce_for_fan_in
from farehouse.sources.scratch import materialize, temporary_tables

UNDETERMINED = "und"
LETTER = r"\p{L}"

MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 14
GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
SPARSE_FEATURE = np.dtype([("column", np.uint16), ("value", np.float16)])

# Each training document is augmented with excerpts of these lengths to improve accuracy on short texts.
EXCERPT_CHARS = (12, 40, 160)
TRAINING_STEPS = 400
EXAMPLES_PER_STEP = 96
LEARNING_RATE = 0.3

# Use an exhaustive code (one bit per binary split of the languages) for up to this many languages.
MAX_EXHAUSTIVE_LANGUAGES = 6


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. `codewords` (1 or -1) and `reliability` have a row per language, `weights` per bit."""

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def predict(self, text: str) -> tuple[str, float, float]:
        """Return the top language, its probability and its margin over the runner-up. Ties break alphabetically."""
        features = ngram_features(text)
        if features is None or not self.languages:
            return UNDETERMINED, 0.0, 0.0
        losses = (
            self.reliability
            * np.logaddexp(0, -self.codewords * (self.weights @ features))
        ).sum(axis=1)
        odds = np.exp(losses.min() - losses)
        second, best = np.sort(np.append(odds / odds.sum(), 0))[-2:]
        return self.languages[losses.argmin()], float(best), float(best - second)


def fit_language_model(
    docs: DataFrame, max_documents: int = 4000, seed: int = 42
) -> LanguageModel:
    """Fit a model on a sample of at most `max_documents` distinct texts, balanced across languages.

    Only texts with a letter and a non-null `lang` are eligible; if there are none, the model has no languages.
    The sample depends only on texts, labels and the seed. Features are extracted on the executors and have a
    bounded size regardless of text length. They are collected to the driver in place of the texts.
    """

    def generate_examples(lang: str, sample_key: int, text: str) -> Iterator[tuple]:
        starts = np.random.default_rng(sample_key).integers(
            0, np.maximum(len(text) - np.array(EXCERPT_CHARS), 0) + 1
        )
        excerpts = [
            text[start : start + length] for start, length in zip(starts, EXCERPT_CHARS)
        ]
        for index, example in enumerate([text, *excerpts]):
            if (features := ngram_features(example)) is not None:
                nonzero = np.flatnonzero(features)
                yield lang, sample_key, index, np.rec.fromarrays(
                    [nonzero, features[nonzero]], SPARSE_FEATURE
                ).tobytes()

    sample_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 1).alias("draw")
    labelled = select_texts(docs, "lang").where(
        F.isnotnull("lang") & F.col("text").rlike(LETTER)
    )
    labelled = labelled.select(F.col("lang").cast("string"), sample_key, "text")
    with temporary_tables(docs.sparkSession, "language-sample") as store:
        keys = store(labelled.select("lang", "draw").distinct())
        with_counts = attach(
            keys,
            store(keys.groupBy("lang").count()),
            ["lang"],
            weight="count",
            spread=["draw"],
        )
        # A uniform key times its language's document count is roughly proportional to its rank in that language.
        ranked = coalesce_for_fan_in(with_counts).orderBy(
            F.expr("double(draw) * count"), "lang"
        )
        sampled_keys = store(ranked.limit(max_documents).drop("count"))
        sample = attach(labelled, sampled_keys, ["lang", "draw"], "inner").distinct()
        examples = map_rows(
            sample,
            generate_examples,
            "lang string, draw long, number int, features binary",
        ).collect()
    return _fit(sorted(examples), seed)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.1
) -> DataFrame:
    """Predict each row's language, returning `doc_id`, `lang_pred`, `score` (0 to 1), `ambiguous` and `text_key`.

    Predictions use only the text. A prediction is ambiguous if its margin over the runner-up is below
    `min_margin`. A text that is null or has no letters is labelled `und` and ambiguous, with a score of 0.

    Texts are never truncated, other columns are ignored, and empty input produces an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(doc_id: int, text: str, key: int) -> Iterator[tuple]:
        language, score, margin = broadcast_model.value.predict(text)
        yield doc_id, language, score, not score or margin < min_margin, key

    schema = (
        "doc_id long, lang_pred string, score double, ambiguous boolean, text_key long"
    )
    return map_rows(select_texts(docs).select("*", text_key()), predict, schema)


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.1
) -> DataFrame:
    """Drop rows whose language is ambiguous, preserving all columns and duplicate rows.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return (
            alias_unused_columns(docs, "text")
            .where(valid_utf8_text().rlike(LETTER))
            .toDF(*docs.columns)
        )
    ambiguous_keys = (
        identify_languages(docs, model, min_margin)
        .where("ambiguous")
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    keyed_docs = alias_unused_columns(docs, "doc_id", "text").select("*", text_key())
    identified_docs = attach(
        keyed_docs,
        materialize(ambiguous_keys, "unidentified"),
        DOCUMENT_KEY,
        "left_anti",
    )
    return identified_docs.drop("text_key").toDF(*docs.columns)


def ngram_features(text: str) -> np.ndarray | None:
    """Return the square roots of the hashed n-gram relative frequencies, or None if the text has no letters.

    The text is lowercased, and each run of non-letters is collapsed to a single space.
    """
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = _letter_mask()[code_points]
    if not is_letter.any():
        return None
    code_points = np.where(is_letter, code_points, ord(" "))[
        is_letter | np.append(True, is_letter[:-1])
    ]
    counts = np.zeros(1 << FEATURE_BITS, np.int64)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[shift:]) * GOLDEN_RATIO_32
        counts += np.bincount(hashes >> (32 - FEATURE_BITS), minlength=len(counts))
    return np.sqrt(counts.astype(np.float32) / float(counts.sum()))


def make_codewords(n_languages: int, rng: np.random.Generator) -> np.ndarray:
    """Build an exhaustive code for few languages; otherwise pick the best-separated of 100 balanced random codes."""
    if n_languages <= MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return 2.0 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    balanced_code = np.tile(
        2.0 * (np.arange(n_languages)[:, None] % 2) - 1, ceil(10 * log2(n_languages))
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


@cache
def _letter_mask() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def _fit(examples: list[Row], seed: int) -> LanguageModel:
    rng = np.random.default_rng(seed)
    languages, labels = np.unique(
        np.array([example.lang for example in examples], object), return_inverse=True
    )
    sparse = [np.frombuffer(example.features, SPARSE_FEATURE) for example in examples]
    codewords = make_codewords(len(languages), rng).astype(np.float32)
    weights = np.zeros((codewords.shape[1], 1 << FEATURE_BITS), np.float32)
    if len(languages) < 2:
        return LanguageModel(list(languages), codewords, codewords, weights)

    def build_dense_batch(indices: np.ndarray) -> np.ndarray:
        features = np.zeros((len(indices), weights.shape[1]), np.float32)
        for dense, index in zip(features, indices):
            dense[sparse[index]["column"]] = sparse[index]["value"]
        return features

    optimiser = Adam(weights, floor=1e-4)
    for step in range(TRAINING_STEPS):
        batch_indices = rng.integers(
            len(labels), size=min(EXAMPLES_PER_STEP, len(labels))
        )
        features = build_dense_batch(batch_indices)
        errors = (
            np.tanh(features @ weights.T / 2) - codewords[labels[batch_indices]]
        ) / 2
        optimiser.step(
            errors.T @ features / len(batch_indices),
            LEARNING_RATE * (1 - step / TRAINING_STEPS),
        )

    logits = np.array(
        [weights[:, features["column"]] @ features["value"] for features in sparse]
    )
    n_correct = np.ones(codewords.shape)
    np.add.at(n_correct, labels, logits * codewords[labels] > 0)
    # Codewords differ in about half their bits, so rows that sum to 2 make loss differences approximate log-odds.
    return LanguageModel(
        list(languages),
        codewords,
        2 * n_correct / n_correct.sum(axis=1, keepdims=True),
        weights,
    )
