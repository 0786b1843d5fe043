"""Exact deduplication: group by a content hash, then compare the bytes within each group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.columns import aliased_exprs
from farehouse.llm.corpus import (
    WHITESPACE_CHARS,
    filter_kept_documents,
    is_group_representative,
    text_key,
    select_texts,
)
from farehouse.llm.skew import attach
from farehouse.sources.scratch import materialize, temporary_tables

# Matches any whitespace run except a single space, which is the common case and needs no replacement.
IRREGULAR_WHITESPACE = rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<!\x20))"


def find_exact_duplicates(docs: DataFrame, hash_bits: int = 128) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `text_key` for each input row.

    Texts are duplicates if they match after collapsing each whitespace run to one space; null equals empty. Each
    group keeps exactly one row with the smallest `doc_id` (nulls last), even if that id is duplicated.

    Only hashes are shuffled to find the groups. Texts in multi-row groups are then compared, with each task
    shuffling one copy of each text. If there is a hash collision, rows are matched on the full text instead.

    Text is never truncated, other columns are ignored, and empty input produces an empty result.
    """
    normalized = F.regexp_replace("text", IRREGULAR_WHITESPACE, " ").alias("normalised")
    hashed = (
        select_texts(docs)
        .select("doc_id", text_key(), normalized)
        .withColumn("text_sha256", F.sha2("normalised", 256))
    )
    content_hash = F.unhex(F.substring("text_sha256", 1, hash_bits // 4)).alias(
        "content_hash"
    )

    with temporary_tables(docs.sparkSession, "exact-dedup") as store:
        members = store(hashed.drop("normalised")).select("*", content_hash)
        duplicate_hashes = store(
            members.groupBy("content_hash").count().where("count > 1")
        )
        with_text = hashed.select("*", content_hash)
        candidates = attach(
            with_text,
            duplicate_hashes,
            ["content_hash"],
            "inner",
            weight="count",
            spread=["doc_id"],
        )
        text_groups = candidates.groupBy("content_hash", "normalised").agg(
            *aliased_exprs(keep_id="min(doc_id)", group_size="count(*)")
        )
        groups, join_keys = store(text_groups.drop("normalised")), ["content_hash"]
        if groups.count() > duplicate_hashes.count():
            members, groups, join_keys = (
                with_text,
                store(text_groups),
                ["content_hash", "normalised"],
            )
        grouped = attach(
            members, groups, join_keys, weight="group_size", spread=["doc_id"]
        ).withColumns(
            {
                "keep_id": F.coalesce("keep_id", "doc_id"),
                "group_size": F.coalesce("group_size", F.lit(1)),
            }
        )
        is_kept = is_group_representative("text_sha256", "keep_id").alias("kept")
        decisions = grouped.select(
            "doc_id", "keep_id", "group_size", is_kept, "text_sha256", "text_key"
        )
        return materialize(decisions, "exact-copies")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows of `docs` that `find_exact_duplicates` marks as kept, with all their columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))
