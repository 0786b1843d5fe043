"""Helpers for reading documents with arbitrary extra columns and applying keep/drop decisions to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.columns import aliased_exprs
from farehouse.llm.skew import attach
from farehouse.sources.scratch import materialize

# ASCII whitespace: space, and tab through carriage return. A word is a run of any other characters.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

# Identifies a document even when ids are null or duplicated. Rows that match on both columns are duplicates.
DOCUMENT_KEY = ("doc_id", "text_key")


def alias_unused_columns(df: DataFrame, *used_columns: str) -> DataFrame:
    """Give all columns except `used_columns` positional names to avoid collisions with intermediate columns."""
    if missing := [name for name in used_columns if name not in df.columns]:
        raise ValueError(f"The input lacks the columns {missing}.")
    used_indices = {df.columns.index(name) for name in used_columns}
    return df.toDF(
        *(
            name if index in used_indices else f"carried_{index}"
            for index, name in enumerate(df.columns)
        )
    )


def valid_utf8_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def text_key() -> Column:
    return F.xxhash64(valid_utf8_text()).alias("text_key")


def select_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select `doc_id`, a non-null `text` and any `extra_columns`."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return alias_unused_columns(docs, "doc_id", "text", *extra_columns).select(
        doc_id, valid_utf8_text().alias("text"), *extra_columns
    )


def in_fold(fold: int, folds: int) -> Column:
    """Return true where the CRC-32 of `doc_id` as a string, modulo `folds`, equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def is_group_representative(group_col: str, min_id_col: str) -> Column:
    """Return true for exactly one row per group whose `doc_id` equals `min_id_col`, even if that id is duplicated."""
    id_window = Window.partitionBy(group_col, "doc_id").orderBy("text_key")
    return F.col("doc_id").eqNullSafe(F.col(min_id_col)) & (
        F.row_number().over(id_window) == 1
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the deduplicated rows of `docs` marked as `kept` in `decisions`, which has one row per input row.

    Only documents with a row to drop are joined, so the texts are not shuffled as long as there are few of those.
    """
    doc_stats = decisions.groupBy(*DOCUMENT_KEY).agg(
        *aliased_exprs(n_rows="count(*)", kept="bool_or(kept)")
    )
    affected_keys = materialize(
        doc_stats.where("n_rows > 1 OR NOT kept"), "losing-documents"
    )
    aliased_docs = alias_unused_columns(docs, "doc_id", "text")
    flagged_docs = attach(
        aliased_docs.select("*", text_key()), affected_keys, DOCUMENT_KEY
    )
    kept_docs = flagged_docs.where("kept IS NULL").select(*aliased_docs.columns)
    if not affected_keys.where("kept").isEmpty():
        window = Window.partitionBy(*DOCUMENT_KEY).orderBy(
            F.xxhash64(F.struct(*aliased_docs.columns).cast("string"))
        )
        duplicates = flagged_docs.where("kept").withColumn(
            "repeat", F.row_number().over(window)
        )
        kept_docs = kept_docs.union(
            duplicates.where("repeat = 1").select(*aliased_docs.columns)
        )
    return kept_docs.toDF(*docs.columns)
