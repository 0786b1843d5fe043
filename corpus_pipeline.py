"""Pipeline that converts raw documents into the token IDs of a training mix.

Each stage takes the SparkSession, the previous stage's output, and the input directory. All stages except the last
preserve the `documents` schema. Every stage handles nulls, duplicate rows and empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.exact_dedup import drop_exact_duplicates
from farehouse.llm.language_id import drop_unidentified, fit_language_model
from farehouse.llm.mixing import mix_sources
from farehouse.llm.queries import MIX_CONFIG, documents
from farehouse.llm.simhash import drop_near_duplicates
from farehouse.llm.tokenization import round_trip_documents
from farehouse.session import build_session
from farehouse.sources.scratch import materialize, temporary_tables


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled rows, then drop texts that are null, have no letters or are ambiguous.

    If there are no labelled rows to train on, every text containing a letter is kept.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest ID."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest ID per connected component of SimHash fingerprints."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share of words. Each row appears zero to three times."""
    return mix_sources(docs, MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `ids` and `n_tokens` for every row of the mix. A null text has no token IDs.

    `decoded_sha256` is the hash of the text obtained by decoding the token IDs.
    """
    return (
        round_trip_documents(docs)
        .withColumn("decoded_sha256", F.sha2("text", 256))
        .drop("text")
    )


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = documents(spark, sf_dir)
    with temporary_tables(spark, "corpus-stages") as materialize_temp:
        for _, stage in intermediate_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "corpus")


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument("input", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new Parquet folder")
    arguments = parser.parse_args()
    run(build_session(), arguments.input).write.parquet(arguments.output)
