"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from farehouse.functions.columns import aliased_exprs
from farehouse.llm.components import connected_components
from farehouse.llm.corpus import (
    filter_kept_documents,
    is_group_representative,
    text_key,
    select_texts,
)
from farehouse.llm.hamming import hamming_links
from farehouse.llm.skew import attach
from farehouse.llm.tasks import Columns, map_batches
from farehouse.sources.scratch import materialize, temporary_tables

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 32_768


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and every occurrence of a shingle is counted. A text with fewer than
    `shingle_words` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    normalised = b" ".join(words)
    offsets = np.zeros(len(words) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1, out=offsets[1:])
    width = min(shingle_words, len(words))
    starts = offsets[:-width]
    ends = offsets[width:] - 1
    bit_counts = np.zeros(64, np.int64)
    for batch_start in range(0, len(starts), SHINGLE_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + SHINGLE_BATCH_SIZE)
        spans = zip(starts[batch_slice].tolist(), ends[batch_slice].tolist())
        hashes = np.array(
            [xxh64_intdigest(normalised[start:end], HASH_SEED) for start, end in spans],
            np.uint64,
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > len(starts)).view(np.int64)[0])


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row: `doc_id`, `fingerprint` in hex, `component_id`, `component_size`, `kept` and
    `text_key`.

    Documents are connected if the Hamming distance between their fingerprints is at most `max_distance`.
    `component_id` is the smallest id in the component, and is null only if all its ids are null. Exactly one row per
    component is kept, even if that id is duplicated. Null texts and texts with no words have fingerprint 0, which
    is matched like any other.

    Documents with the same fingerprint are collapsed into a single graph node before the search.

    Texts are never truncated, other columns are ignored, and empty input returns an empty result.
    """

    def compute_fingerprints(batch: pa.RecordBatch) -> Columns:
        fingerprints = [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        return batch["doc_id"], batch["text_key"], fingerprints

    binary_docs = select_texts(docs).select(
        "doc_id", text_key(), F.col("text").cast("binary")
    )
    with temporary_tables(docs.sparkSession, "simhash") as store:
        members = store(
            map_batches(
                binary_docs,
                compute_fingerprints,
                "doc_id long, text_key long, node long",
            )
        )
        nodes = store(
            members.groupBy("node").agg(
                *aliased_exprs(least_id="min(doc_id)", n_docs="count(*)")
            )
        )
        node_components = connected_components(
            hamming_links(nodes.select("node"), max_distance, store), store
        )
        labelled_nodes = store(
            attach(nodes, node_components, ["node"]).withColumn(
                "component", F.coalesce("component", "node")
            )
        )
        agg_exprs = aliased_exprs(
            component_id="min(least_id)", component_size="sum(n_docs)"
        )
        components = store(labelled_nodes.groupBy("component").agg(*agg_exprs))
        members = attach(
            members, labelled_nodes, ["node"], weight="n_docs", spread=["doc_id"]
        )
        members = attach(
            members,
            components,
            ["component"],
            weight="component_size",
            spread=["doc_id"],
        )
        fingerprint_hex = F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint")
        is_kept = is_group_representative("component", "component_id").alias("kept")
        result = members.select(
            "doc_id",
            fingerprint_hex,
            "component_id",
            "component_size",
            is_kept,
            "text_key",
        )
        return materialize(result, "near-copies")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate `docs` to one row per `find_near_duplicates` component, preserving all columns."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )
