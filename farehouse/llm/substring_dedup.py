"""Exact substring deduplication (Lee et al., 2022) using sharded run-length indexes.

A full corpus is too large to index on one machine, so its byte windows are sharded by content (`fragments.py`):

1. Shuffle only the anchors. A fragment whose anchor occurs once cannot contain a duplicate; the rest are *candidates*.
2. Fetch and deduplicate the candidate fragments. Only the earliest copy can contain a window's first occurrence.
3. Index each shard and use its matching statistics to identify first occurrences.
4. Treat all remaining candidate windows as duplicates and remove the bytes they cover.

A set of windows is encoded as *bounds*: a sorted array of alternating range start and end positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.columns import aliased_exprs
from farehouse.llm.components import compute_star_edges
from farehouse.llm.corpus import DOCUMENT_KEY, text_key, select_texts
from farehouse.llm.fragments import MAX_WINDOW_BYTES, Fragments, split_into_fragments
from farehouse.llm.run_length_index import RunLengthIndex
from farehouse.llm.skew import attach, null_safe_join
from farehouse.llm.tasks import Columns, map_batches, map_groups, map_rows
from farehouse.session import overridden
from farehouse.sources.scratch import Materializer, materialize, temporary_tables

# Anchor lengths as fractions of the window size. Fragments with a hot anchor are re-split using the next length.
ANCHOR_LENGTH_RATIOS = (0.32, 0.64, 0.9, 1)
MAX_FRAGMENTS_PER_ANCHOR = 1000
FRAGMENTS_PER_SHARD = 2000

# Each step is materialized, so its shuffle files can be deleted immediately instead of at a later garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

MAX_DOC_ID = 2**63 - 1
RANGES_SCHEMA = "doc_id long, text_key long, start int, end int"


def remove_repeated_passages(
    docs: DataFrame,
    window_bytes: int = 100,
    max_per_anchor: int = MAX_FRAGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove passages that already occur earlier in the corpus.

    Returns one row per input row: `doc_id`, `n_bytes`, the `removed` byte spans (`start`, `end`) and the `kept` bytes.

    A byte is removed if it is in a substring of length `window_bytes` that also starts earlier in the input, either
    in a document with a smaller id or earlier in the same document. Matches never cross documents, but may split a
    multi-byte character, so `kept` is binary. Null ids sort last, and different texts with the same id are ordered
    by hash. Duplicate rows count as one document and get the same result. `max_per_anchor` affects only the
    execution plan.

    Texts are never truncated, other columns are ignored, and empty input returns an empty result.
    """
    if not 1 <= window_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"A window must have from 1 to {MAX_WINDOW_BYTES} bytes.")
    keyed_docs = select_texts(docs).select(
        "doc_id", text_key(), F.col("text").cast("binary")
    )
    with overridden(docs.sparkSession, SHUFFLE_CLEANUP_CONF), temporary_tables(
        docs.sparkSession, "passages"
    ) as store:
        candidates = store(
            _ranges_to_bounds(
                _find_candidate_ranges(keyed_docs, window_bytes), "suspect"
            )
        )
        passages = attach(keyed_docs, candidates, DOCUMENT_KEY, "inner").withColumn(
            "offset", F.lit(0)
        )
        fragments = _rebalance_fragments(passages, window_bytes, max_per_anchor, store)
        shards = fragments.withColumn(
            "shard",
            F.pmod("anchor", F.lit(fragments.count() // FRAGMENTS_PER_SHARD + 1)),
        )
        first_seen = _ranges_to_bounds(
            map_groups(
                shards,
                "shard",
                partial(_first_occurrences, window_bytes),
                RANGES_SCHEMA,
            ),
            "first",
        )
        repeats = _symmetric_difference(
            F.col("suspect"), F.coalesce("first", F.array())
        ).alias("repeats")
        duplicates = null_safe_join(
            candidates, first_seen, DOCUMENT_KEY, "left"
        ).select(*DOCUMENT_KEY, repeats)
        duplicates = materialize(
            duplicates.where("size(repeats) > 0"), "repeated-windows"
        )
    annotated_docs = attach(keyed_docs, duplicates, DOCUMENT_KEY).select(
        "doc_id", "text", "repeats"
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_rows(
        annotated_docs, partial(_remove_repeated_spans, window_bytes), schema
    )


def _anchor_lengths(window_bytes: int) -> list[int]:
    return sorted({max(int(window_bytes * ratio), 1) for ratio in ANCHOR_LENGTH_RATIOS})


def _find_candidate_ranges(keyed_docs: DataFrame, window_bytes: int) -> DataFrame:
    """Find the ranges of fragments that are periodic or share an anchor with another fragment.

    To limit skew, each batch shuffles only one row under each anchor's key, even for hot anchors.
    """
    anchor_bytes = _anchor_lengths(window_bytes)[0]

    def extract_anchors(batch: pa.RecordBatch) -> Columns:
        row_indices, fragments = _fragment_texts(
            batch["text"].to_pylist(), window_bytes, anchor_bytes
        )
        _, first_indices, inverse, counts = np.unique(
            fragments.anchors,
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )
        # Later occurrences in the batch are already known candidates, so they can go to any partition.
        shuffle_keys = fragments.anchors + (
            np.arange(len(row_indices)) - first_indices[inverse]
        )
        is_candidate = fragments.periodic | (counts[inverse] > 1)
        return (
            batch["doc_id"].take(row_indices),
            batch["text_key"].take(row_indices),
            fragments.starts,
            fragments.ends,
            shuffle_keys,
            is_candidate,
        )

    eligible_docs = keyed_docs.where(F.length("text") >= window_bytes)
    ranges = map_batches(
        eligible_docs,
        extract_anchors,
        f"{RANGES_SCHEMA}, destination long, known boolean",
    )
    rows_per_key = F.count("*").over(Window.partitionBy("destination"))
    return ranges.withColumn("company", rows_per_key).where("known OR company > 1")


def _rebalance_fragments(
    passages: DataFrame, window_bytes: int, max_per_anchor: int, store: Materializer
) -> DataFrame:
    """Return the earliest copy of each distinct candidate fragment, re-splitting fragments with hot anchors.

    A common line that appears in many different contexts creates a hot anchor. Longer anchors include more of that
    context, up to the full window. Identical windows share an anchor at every length, so they stay co-located.
    """
    balanced_dfs = []
    for anchor_bytes in _anchor_lengths(window_bytes):
        fragments = store(_distinct_fragments(passages, window_bytes, anchor_bytes))
        hot_anchors = store(
            fragments.groupBy("anchor").count().where(F.col("count") > max_per_anchor)
        )
        if anchor_bytes == window_bytes or hot_anchors.isEmpty():
            break
        with_counts = attach(
            fragments, hot_anchors, ["anchor"], weight="count", spread=["text"]
        )
        balanced_dfs.append(with_counts.where("count IS NULL").drop("count"))
        all_windows = F.array(F.lit(0), F.length("text") - window_bytes + 1)
        passages = with_counts.where("count IS NOT NULL").withColumn(
            "suspect", all_windows
        )
    return reduce(DataFrame.unionByName, balanced_dfs, fragments)


def _distinct_fragments(
    passages: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Split the candidate ranges in `suspect` into fragments and keep the earliest copy of each.

    `offset` is the byte position of `text` within its document.
    """

    def extract_fragments(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].to_pylist()
        range_rows = np.repeat(
            np.arange(batch.num_rows), batch["suspect"].value_lengths().to_numpy() // 2
        )
        bounds = batch["suspect"].flatten().to_numpy().reshape(-1, 2)
        range_texts = [
            texts[row][start : end + window_bytes - 1]
            for row, (start, end) in zip(range_rows, bounds.tolist())
        ]
        range_indices, fragments = _fragment_texts(
            range_texts, window_bytes, anchor_bytes
        )
        spans = zip(
            range_indices.tolist(),
            fragments.starts.tolist(),
            (fragments.ends + window_bytes - 1).tolist(),
        )
        row_indices = range_rows[range_indices]
        offsets = (
            batch["offset"].to_numpy()[row_indices]
            + bounds[range_indices, 0]
            + fragments.starts
        )
        fragment_texts = [range_texts[i][start:end] for i, start, end in spans]
        return (
            batch["doc_id"].take(row_indices),
            batch["text_key"].take(row_indices),
            offsets,
            fragments.anchors,
            fragment_texts,
        )

    schema = "doc_id long, text_key long, offset int, anchor long, text binary"
    occurrences = map_batches(
        passages.select(*DOCUMENT_KEY, "offset", "text", "suspect"),
        extract_fragments,
        schema,
    )
    position_expr = f"struct(coalesce(doc_id, {MAX_DOC_ID}), text_key, offset, doc_id)"
    earliest = occurrences.groupBy("anchor", "text").agg(
        *aliased_exprs(place=f"min({position_expr})")
    )
    return earliest.select(
        "place.doc_id", "place.text_key", "place.offset", "anchor", "text"
    )


def _fragment_texts(
    texts: list[bytes], window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, Fragments]:
    """Split texts into fragments, returning each fragment's source text index and the concatenated fragments."""
    fragments_by_text = [
        split_into_fragments(text, window_bytes, anchor_bytes) for text in texts
    ]
    text_indices = np.repeat(
        np.arange(len(fragments_by_text)),
        [len(fragments.starts) for fragments in fragments_by_text],
    )
    return text_indices, Fragments(*map(np.concatenate, zip(*fragments_by_text)))


def _first_occurrences(window_bytes: int, shard: pa.Table) -> Columns:
    """Return the ranges of windows in a shard that have no earlier duplicate.

    Matches of at least `window_bytes` transitively connect all copies of a window.
    """
    shard = shard.sort_by([(name, "ascending") for name in (*DOCUMENT_KEY, "offset")])
    index = RunLengthIndex(shard["text"].to_pylist())
    match_positions, match_lengths = index.matching_statistics()
    matched = np.flatnonzero(match_lengths >= window_bytes)
    duplicate_positions, _ = compute_star_edges(matched, match_positions[matched])

    is_first = (
        np.repeat(index.ends, index.lengths + 1) - np.arange(len(match_positions))
        >= window_bytes
    )
    is_first[duplicate_positions] = False
    starts, ends = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
    row_indices = np.searchsorted(index.ends, starts)
    shift = (shard["offset"].to_numpy() - index.ends + index.lengths)[row_indices]
    return (
        shard["doc_id"].take(row_indices),
        shard["text_key"].take(row_indices),
        starts + shift,
        ends + shift,
    )


def _ranges_to_bounds(ranges: DataFrame, name: str) -> DataFrame:
    """Aggregate each document's disjoint ranges into a bounds array, merging adjacent ranges."""
    bounds = _symmetric_difference(F.collect_set("start"), F.collect_set("end"))
    return ranges.groupBy(*DOCUMENT_KEY).agg(bounds.alias(name))


def _symmetric_difference(left: Column, right: Column) -> Column:
    """Return the sorted positions that appear in exactly one of the two arrays.

    Given the bounds of a set and of one of its subsets, the result is the bounds of their set difference.
    """
    return F.sort_array(
        F.concat(F.array_except(left, right), F.array_except(right, left))
    )


def _remove_repeated_spans(
    window_bytes: int, doc_id: int, text: bytes, repeats: list[int] | None
) -> Iterator[tuple]:
    bounds = iter(repeats or ())
    removed_spans, kept_chunks, cursor = [], [], 0
    for start, end in zip(bounds, bounds):
        if removed_spans and start <= cursor:
            start, _ = removed_spans.pop()
        kept_chunks.append(text[cursor:start])
        cursor = end + window_bytes - 1
        removed_spans.append((start, cursor))
    yield doc_id, len(text), removed_spans, b"".join([*kept_chunks, text[cursor:]])
