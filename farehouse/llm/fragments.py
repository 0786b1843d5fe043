"""Split text into fragments so that identical windows always fall in fragments with the same anchor.

A *window* is the fixed-length substring at a byte offset. Its anchor is its minimizer (Roberts et al., 2004): the
smallest hash of its shorter substrings. Adjacent windows usually share an anchor, and those that do form a fragment.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Windows are processed in blocks so that a position fits in the low bits of a hash as a tie-breaker.
POSITION_BITS = 20
BLOCK_WINDOWS = 1 << 16
MAX_WINDOW_BYTES = (1 << POSITION_BITS) - BLOCK_WINDOWS
POSITION_MASK = np.uint64((1 << POSITION_BITS) - 1)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class Fragments(NamedTuple):
    """Ranges [`starts`, `ends`) of window offsets. Only a `periodic` fragment can contain duplicate windows."""

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    periodic: np.ndarray


def split_into_fragments(
    text: bytes, window_bytes: int, anchor_bytes: int
) -> Fragments:
    """Split a text of at least one window into fragments, each with fewer than `2 * window_bytes` windows."""
    blocks = []
    for offset in range(0, len(text) - window_bytes + 1, BLOCK_WINDOWS):
        hashes = _rolling_hashes(
            text[offset : offset + BLOCK_WINDOWS + window_bytes - 1], anchor_bytes
        )
        packed_hashes = hashes & ~POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _expand_windows(
            packed_hashes, 1, window_bytes - anchor_bytes + 1, np.minimum
        )
        minimizer_bounds = _run_bounds(minimizers)
        anchors = hashes[minimizers[minimizer_bounds[:-1]] & POSITION_MASK].view(
            np.int64
        )
        # In periodic text the minimizer's position changes with almost every window, but its value does not.
        splits = _run_bounds(anchors, minimizer_bounds[:-1] // window_bytes)
        bounds = minimizer_bounds[splits] + offset
        blocks.append(
            (
                bounds[:-1],
                bounds[1:],
                anchors[splits[:-1]],
                splits[1:] - splits[:-1] > 1,
            )
        )
    return Fragments(*map(np.concatenate, zip(*blocks)))


def _run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows, followed by the end index of the last run."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for values in columns:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return is_boundary.nonzero()[0]


def _rolling_hashes(text: bytes, length: int) -> np.ndarray:
    """Hash the `length` bytes starting at each position."""
    span = min(length, 8)
    prefixes = np.ndarray(
        len(text) - span + 1, "<u8", text + bytes(7), strides=(1,)
    ) << np.uint64(64 - 8 * span)
    return _expand_windows(
        _mix_bits(prefixes),
        span,
        length,
        lambda left, right: _mix_bits(left * np.uint64(3) + right),
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values *= GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    return values


def _expand_windows(
    values: np.ndarray, span: int, length: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from `span` items to `length` items by repeated doubling."""
    while span < length:
        step = min(span, length - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values
