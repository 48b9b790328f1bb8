"""An FM-index (Ferragina and Manzini, 2000) over one shard's word ids, with batched phrase search."""

from __future__ import annotations

import numpy as np

from yescast.llm.bits import BitVector
from yescast.llm.shards import is_run_start

# Interval between sampled text positions. Locating an occurrence takes fewer steps than this.
SUFFIX_SAMPLE_INTERVAL = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only ties. ``symbols`` must end in a unique 0 sentinel."""
    n = len(symbols)
    bit_width = max(8, int(symbols.max()).bit_length())
    prefix_length = 63 // bit_width
    keys = np.zeros(n, np.int64)
    for offset in range(prefix_length):
        keys <<= bit_width
        keys[: max(0, n - offset)] |= symbols[offset:]

    order = np.empty(n, np.int64)
    ranks = np.empty(n, np.int64)
    rows = suffixes = np.arange(n)
    while len(rows):
        sort_idx = np.argsort(keys)
        suffixes = suffixes[sort_idx]
        is_group_start = is_run_start(keys[sort_idx])
        order[rows] = suffixes
        ranks[suffixes] = np.maximum.accumulate(rows * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = ranks[suffixes] * n + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order


class WaveletTree:
    """A wavelet tree in matrix layout: one bit vector per level, with all left children before all right ones.

    Levels partition on the least significant bit first, so the leaves are sorted by symbol.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels: list[tuple[BitVector, int]] = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = (symbols & 1 << bit).astype(bool)
            left = symbols.compress(~is_set)
            self.levels.append((BitVector.of(is_set), len(left)))
            symbols = np.concatenate([left, symbols.compress(is_set)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the count of smaller symbols plus the symbol's rank at each position (default: the stored symbol)."""
        for bit, (level, n_left) in enumerate(self.levels):
            n_ones = level.rank(positions)
            goes_right = level[positions] if symbols is None else symbols & 1 << bit
            positions = np.where(goes_right, n_left + n_ones, positions - n_ones)
        return positions


class FmIndex:
    """The Burrows-Wheeler transform of positive symbols, stored in a wavelet tree, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0).astype(np.int32)
        order = suffix_array(symbols)
        is_sampled = order % SUFFIX_SAMPLE_INTERVAL == 0
        self.n_rows = len(symbols)
        self.transform = WaveletTree(symbols[order - 1])
        self.sampled = BitVector.of(is_sampled)
        self.samples = order[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the half-open row range matching each phrase ``symbols[end - length : end]`` by backward search."""
        rows = np.repeat([[0], [self.n_rows]], len(ends), axis=1)
        active, n_read = np.arange(len(ends)), 0
        while len(active):
            n_read += 1
            rows[:, active] = self.transform.sorted_rank(
                rows[:, active], symbols[ends[active] - n_read]
            )
            active = active[
                (rows[0, active] < rows[1, active]) & (lengths[active] > n_read)
            ]
        return rows

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for n_steps in range(SUFFIX_SAMPLE_INTERVAL):
            is_sampled = self.sampled[rows]
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + n_steps
            )
            pending = pending[~is_sampled]
            rows = self.transform.sorted_rank(rows[~is_sampled])
        return positions
