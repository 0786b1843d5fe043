"""A run-length index over one shard of strings, and the matching statistics of those strings against it.

The Burrows-Wheeler transform (BWT) is run-length encoded, and the suffix array is sampled at the end of each run
(Gagie, Navarro and Prezza, 2020). Matching statistics are streamed right to left as in Bannai, Gagie and I (2020).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Alphabet: 0 is padding, SEPARATOR terminates each string, and byte values start at SEPARATOR + 1.
SEPARATOR = 1
SYMBOL_BITS = 9
SYMBOLS_PER_KEY = 63 // SYMBOL_BITS


class RunLengthIndex:
    """An index of one or more strings. Positions are offsets into the concatenated, separator-terminated strings."""

    def __init__(self, strings: Sequence[bytes]):
        self.lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        self.ends = np.cumsum(self.lengths + 1) - 1
        self.text = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(
            np.uint16
        ) + (SEPARATOR + 1)
        self.text[self.ends] = SEPARATOR

        suffixes = suffix_array(self.text)
        bwt = self.text[suffixes - 1]
        self.run_starts = np.flatnonzero(np.append(True, bwt[1:] != bwt[:-1]))
        self.run_symbols = bwt[self.run_starts]
        self.run_lengths = np.diff(self.run_starts, append=len(bwt))
        self.run_end_samples = suffixes[self.run_starts + self.run_lengths - 1]
        # Separators sort first, so the backward traversal of each string starts at one of these rows.
        self.separator_samples = suffixes[: len(strings)].copy()

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of each suffix's lexicographic predecessor and their longest common prefix length.

        Matches stop at string boundaries. All strings are traversed backwards together by LF mapping. Within a
        run, the previous row has the same BWT symbol, so the match extends by that symbol. At the start of a run
        the match resets, and the sample at the end of the symbol's previous run gives the new predecessor. Only
        those matches need a direct text comparison.
        """
        by_symbol = np.argsort(self.run_symbols, kind="stable")
        lf_starts = np.empty_like(by_symbol)
        run_predecessors = np.empty_like(by_symbol)
        lf_starts[by_symbol] = (
            np.cumsum(self.run_lengths[by_symbol]) - self.run_lengths[by_symbol]
        )
        run_predecessors[by_symbol] = np.roll(self.run_end_samples[by_symbol], 1) - 1
        run_predecessors[lf_starts == len(self.ends)] = self.separator_samples[-1]

        predecessors = np.empty(len(self.text), np.int64)
        is_reset = np.empty(len(self.text), bool)
        row = np.arange(len(self.ends))
        pos = self.separator_samples
        predecessor = np.roll(self.separator_samples, 1)
        is_run_start = True
        while len(row):
            predecessors[pos], is_reset[pos] = predecessor, is_run_start
            run = np.searchsorted(self.run_starts, row, "right") - 1
            # Sorting by symbol keeps the next rows ordered, which improves cache locality in the search above.
            symbols = self.run_symbols[run]
            active = np.argsort(symbols, kind="stable")[
                np.count_nonzero(symbols == SEPARATOR) :
            ]
            run = run[active]
            run_offset = row[active] - self.run_starts[run]
            row = lf_starts[run] + run_offset
            pos = pos[active] - 1
            is_run_start = run_offset == 0
            predecessor = np.where(
                is_run_start, run_predecessors[run], predecessor[active] - 1
            )

        reset_positions = np.flatnonzero(is_reset)
        match_ends = reset_positions + self._common_lengths(
            reset_positions, predecessors[reset_positions]
        )
        return predecessors, np.repeat(
            match_ends, np.diff(reset_positions, prepend=-1)
        ) - np.arange(len(self.text))

    def _common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pack_prefix_keys(self.text)
        max_lengths = np.repeat(self.ends, self.lengths + 1)[left] - left
        lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(max_lengths)
        while len(active):
            n_matched = lengths[active]
            diff_bits = keys[left[active] + n_matched] ^ keys[right[active] + n_matched]
            n_matched += sum(
                diff_bits < 1 << SYMBOL_BITS * n_trailing
                for n_trailing in range(SYMBOLS_PER_KEY)
            )
            lengths[active] = n_matched
            active = active[(diff_bits == 0) & (n_matched < max_lengths[active])]
        return np.minimum(lengths, max_lengths)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(text)
    order = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    rows = np.arange(size)
    keys = _pack_prefix_keys(text)
    prefix_length = SYMBOLS_PER_KEY
    while len(rows):
        by_key = np.argsort(keys)
        keys, suffixes = keys[by_key], order[rows[by_key]]
        order[rows] = suffixes
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffixes] = np.maximum.accumulate(rows * is_group_start) + 1
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = (
            rank[suffixes] * (size + 1)
            + rank[np.minimum(suffixes + prefix_length, size)]
        )
        prefix_length *= 2
    return order


def _pack_prefix_keys(text: np.ndarray) -> np.ndarray:
    """Pack the first `SYMBOLS_PER_KEY` symbols of each suffix into an int64 sort key."""
    padded = np.append(text, np.zeros(SYMBOLS_PER_KEY, text.dtype))
    keys = np.zeros(len(text), np.int64)
    for offset in range(SYMBOLS_PER_KEY):
        keys <<= SYMBOL_BITS
        keys |= padded[offset : offset + len(text)]
    return keys
