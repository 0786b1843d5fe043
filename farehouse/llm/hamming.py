"""Link 64-bit fingerprints within a Hamming distance using multi-index hashing (Norouzi et al., 2012).

Fingerprints are split into segments, each of which keys a hash table. Two close fingerprints must be much closer
in at least one segment, so it is enough to probe a small Hamming ball around each segment and verify the candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.columns import aliased_exprs
from farehouse.llm.components import compute_star_edges
from farehouse.llm.skew import attach
from farehouse.llm.tasks import Columns, map_partitions
from farehouse.sources.scratch import Materializer

# Larger buckets are split into blocks of about this many fingerprints, and the blocks are compared pairwise.
BLOCK_SIZE = 512
LINK_BATCH_SIZE = 1_000_000

# How many candidates can be rejected inside a join for the cost of shuffling one probe.
CANDIDATES_PER_PROBE = 20


class Segment(NamedTuple):
    shift: int
    width: int
    radius: int

    def ball(self) -> list[int]:
        """Return every XOR mask that flips at most `radius` bits."""
        flips = (
            bits
            for count in range(self.radius + 1)
            for bits in combinations(range(self.width), count)
        )
        return [sum(1 << bit for bit in bits) for bits in flips]

    def cost(self, n_fingerprints: int) -> float:
        n_probes = sum(comb(self.width, count) for count in range(self.radius + 1))
        return n_probes * (CANDIDATES_PER_PROBE + n_fingerprints / 2**self.width)


def split_into_segments(n_segments: int, max_distance: int) -> list[Segment]:
    """Return segments such that any pair within `max_distance` bits is within the radius of at least one segment."""
    bounds = [64 - 64 * index // n_segments for index in range(n_segments + 1)]
    radii = [(max_distance - index) // n_segments for index in range(n_segments)]
    return [
        Segment(low, high - low, radius)
        for (high, low), radius in zip(pairwise(bounds), radii)
        if radius >= 0
    ]


def choose_segments(n_fingerprints: int, max_distance: int) -> list[Segment]:
    """Choose the segmentation with the lowest estimated cost.

    Wide segments need more probes and narrow ones produce more false positives. All find the same edges.
    """
    candidates = (
        split_into_segments(n_segments, max_distance)
        for n_segments in range(2, max(max_distance, 3))
    )
    return min(
        candidates,
        key=lambda segments: sum(segment.cost(n_fingerprints) for segment in segments),
    )


def hamming_links(
    nodes: DataFrame,
    max_distance: int,
    store: Materializer,
    segments: list[Segment] | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges that give the same connected components as all fingerprint pairs within `max_distance`.

    `nodes` must be materialized and hold distinct fingerprints in `node`. Each task reduces its verified pairs
    to a spanning forest, so a dense cluster produces about as many edges as it has members.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits.")
    segments = segments or choose_segments(nodes.count(), max_distance)
    blocks = store(_build_blocks(nodes, segments, block_size, store))
    pairs = _candidate_block_pairs(blocks, segments, max_distance)
    for side in ("probe", "found"):
        pairs = pairs.join(
            blocks.selectExpr(f"block AS {side}_block", f"members AS {side}"),
            f"{side}_block",
        )

    def verify_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        edge_buffer, n_buffered = [], 0
        for batch in batches:
            for probe, found in zip(
                _to_unsigned_arrays(batch["probe"]), _to_unsigned_arrays(batch["found"])
            ):
                probe_indices, found_indices = np.nonzero(
                    np.bitwise_count(probe[:, None] ^ found) <= max_distance
                )
                edge_buffer.append((probe[probe_indices], found[found_indices]))
                if (
                    n_buffered := n_buffered + len(probe_indices) + 1
                ) >= LINK_BATCH_SIZE:
                    yield compute_star_edges(*np.hstack(edge_buffer).view(np.int64))
                    edge_buffer, n_buffered = [], 0
        if edge_buffer:
            yield compute_star_edges(*np.hstack(edge_buffer).view(np.int64))

    return map_partitions(
        pairs.select("probe", "found"), verify_candidates, "high long, low long"
    )


def _build_blocks(
    nodes: DataFrame, segments: list[Segment], block_size: int, store: Materializer
) -> DataFrame:
    """Build the hash tables, with one row per bucket block holding its `members` and their bitwise AND and OR."""
    segment_values = [
        F.shiftrightunsigned("node", s.shift).bitwiseAND((1 << s.width) - 1)
        for s in segments
    ]
    entries = nodes.select(
        "node", F.posexplode(F.array(*segment_values)).alias("segment", "value")
    )
    oversized_buckets = store(
        entries.groupBy("segment", "value").count().where(F.col("count") > block_size)
    )
    with_counts = attach(
        entries,
        oversized_buckets,
        ["segment", "value"],
        weight="count",
        spread=["node"],
    )
    salt = F.pmod(F.xxhash64("node"), F.ceil(F.col("count") / block_size)).alias("part")
    blocks = with_counts.groupBy("segment", "value", salt).agg(
        *aliased_exprs(
            members="collect_list(node)", in_all="bit_and(node)", in_any="bit_or(node)"
        )
    )
    return blocks.drop("part").withColumn("block", F.monotonically_increasing_id())


def _candidate_block_pairs(
    blocks: DataFrame, segments: list[Segment], max_distance: int
) -> DataFrame:
    """Return unique block pairs whose buckets are within the segment radius and whose members could match."""
    masks_sql = ", ".join(
        f"array({', '.join(map(str, segment.ball()))})" for segment in segments
    )
    with_masks = blocks.drop("members").withColumn(
        "flip", F.expr(f"explode(array({masks_sql})[segment])")
    )
    probes = with_masks.where("value ^ flip >= value").withColumn(
        "value", F.expr("value ^ flip")
    )
    matches = probes.alias("probe").join(blocks.alias("found"), ["segment", "value"])
    is_unique_pair = "flip <> 0 OR probe.block < found.block OR (probe.block = found.block AND found.in_all <> found.in_any)"
    distance_lower_bound = (
        "bit_count((probe.in_all & ~found.in_any) | (found.in_all & ~probe.in_any))"
    )
    candidates = matches.where(is_unique_pair).where(
        f"{distance_lower_bound} <= {max_distance:d}"
    )
    return candidates.selectExpr(
        "probe.block AS probe_block", "found.block AS found_block"
    )


def _to_unsigned_arrays(list_array: pa.ListArray) -> list[np.ndarray]:
    """Convert each list to a uint64 array, because NumPy counts the bits of a negative number's absolute value."""
    values = list_array.values.to_numpy().view(np.uint64)
    return [
        values[start:end] for start, end in pairwise(list_array.offsets.to_pylist())
    ]
