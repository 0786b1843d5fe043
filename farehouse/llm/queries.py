"""Queries that run each corpus operator with production parameters on a directory's `documents` table.

Results contain digests instead of texts and token ids, so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.corpus import in_fold, select_texts
from farehouse.llm.exact_dedup import find_exact_duplicates
from farehouse.llm.language_id import fit_language_model, identify_languages
from farehouse.llm.mixing import MixConfig, plan_mix
from farehouse.llm.quality import BASE_POLICY, apply_policy, compute_quality_metrics
from farehouse.llm.sanitisation import sanitise
from farehouse.llm.simhash import find_near_duplicates
from farehouse.llm.substring_dedup import remove_repeated_passages
from farehouse.llm.tokenization import decode_documents, encode_documents

MIX_CONFIG = MixConfig(weights=(1, 2, 3), volume=1.0, max_epochs=3)


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the words each document contributes to a mix with round-robin source weights of 1, 2 and 3."""
    return plan_mix(documents(spark, sf_dir), MIX_CONFIG)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash (four-word shingles) and near-duplicate group (Hamming distance <= 4)."""
    return find_near_duplicates(
        documents(spark, sf_dir), shingle_words=4, max_distance=4
    ).drop("text_key")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's metrics, whether it fails the base policy, and whether it passes the prose policy."""
    evaluated = apply_policy(compute_quality_metrics(documents(spark, sf_dir)))
    base_failed = (BASE_POLICY.violations() != 0).alias("base_failed")
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select(
        "doc_id", *metric_cols, base_failed, "kept", "failure_bits", "policy_version"
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's duplicate group after whitespace normalisation, and which member is retained."""
    return find_exact_duplicates(documents(spark, sf_dir)).drop("text_key")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII counts by kind and its spans as `kind:start:end`, including sensitive terms."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    kinds = "email", "ip", "card", "phone"
    return sanitise(documents(spark, sf_dir)).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans("term")).cast("long").alias("n_terms"),
        F.sha2("text", 256).alias("sanitised_sha256"),
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and then decode each document with the default SentencePiece model."""
    encoded = encode_documents(documents(spark, sf_dir))
    with_digest = encoded.withColumn(
        "ids_sha256", F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)
    )
    keep_cols = "doc_id", "n_tokens", "ids_sha256"
    return decode_documents(with_digest, keep=keep_cols).select(
        *keep_cols, F.sha2("text", 256).alias("decoded_sha256")
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding one of four folds out of training."""
    docs = documents(spark, sf_dir)
    held_out = in_fold(2, folds=4)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document after removing the 100-byte substrings that occur earlier in the corpus."""
    return remove_repeated_passages(
        documents(spark, sf_dir), window_bytes=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
