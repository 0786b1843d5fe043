"""Encode documents as SentencePiece token ids and decode them. Neither operation requires a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.corpus import alias_unused_columns, select_texts
from farehouse.llm.piece_codec import codec_of
from farehouse.llm.piece_model import read_model_file
from farehouse.llm.tasks import Columns, map_batches


def broadcast_tokenizer(
    spark: SparkSession, model_path: str | None
) -> Broadcast[bytes]:
    """Validate and broadcast a model file, so executors do not need a local copy."""
    model_bytes = read_model_file(model_path)
    codec_of(model_bytes)
    return spark.sparkContext.broadcast(model_bytes)


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize each row, returning `doc_id`, the token `ids` and `n_tokens`. Null and empty texts have no tokens.

    Out-of-vocabulary characters use byte fallback, and a literal `<s>` or `</s>` is encoded as ordinary text.

    Texts are never truncated, other columns are ignored, and empty input returns an empty result.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, model_path)

    def encode(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], codec_of(tokenizer.value).encode_all(batch["text"])

    encoded = map_batches(
        select_texts(docs), encode, "doc_id long, ids array<int>", row_wise=True
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


def decode_documents(
    encoded: DataFrame, model_path: str | None = None, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's `ids`, returning the `keep` columns and the decoded `text`.

    A null array decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    tokenizer = broadcast_tokenizer(encoded.sparkSession, model_path)
    vocab_size = codec_of(tokenizer.value).size
    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array().cast("array<int>"))
    # array_contains returns null if the array contains a null. Validating whole arrays is much cheaper than filtering.
    all_valid = (
        (F.array_min(ids) >= 0)
        & (F.array_max(ids) < vocab_size)
        & ~F.array_contains(ids, -1)
    )
    valid_ids = F.when(all_valid, ids).otherwise(
        F.filter(ids, lambda token_id: token_id.between(0, vocab_size - 1))
    )
    df = alias_unused_columns(encoded, "ids", *keep)

    def decode(batch: pa.RecordBatch) -> Columns:
        *passthrough_cols, token_ids = batch.columns
        return *passthrough_cols, codec_of(tokenizer.value).decode_all(token_ids)

    schema = (
        df.select(*keep, F.lit(None).cast("string").alias("text"))
        .schema.toNullable()
        .toDDL()
    )
    return map_batches(
        df.select(*keep, valid_ids.alias("known_ids")), decode, schema, row_wise=True
    )


def round_trip_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Encode and then decode each row, returning the `encode_documents` columns plus the decoded `text`.

    Both steps run in one Python worker, so each task holds one copy of the model and transfers the ids to Spark once.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, model_path)

    def round_trip(batch: pa.RecordBatch) -> Columns:
        codec = codec_of(tokenizer.value)
        ids = codec.encode_all(batch["text"])
        return batch["doc_id"], ids, codec.decode_all(ids)

    df = map_batches(
        select_texts(docs),
        round_trip,
        "doc_id long, ids array<int>, text string",
        row_wise=True,
    )
    return df.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "text"
    )
