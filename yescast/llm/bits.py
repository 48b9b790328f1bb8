"""Succinct data structures backed by arrays of 64-bit words. Queries are vectorized: they take and return arrays.

Queries are read-only, so the backing arrays can be memory-mapped.
"""

from __future__ import annotations

import numpy as np

from yescast.llm.shards import sizes_to_offsets


class BitVector:
    """A bit vector that supports rank and select using the cumulative popcount before each word."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.ones_before = sizes_to_offsets(np.bitwise_count(words))

    @classmethod
    def of(cls, bits: np.ndarray) -> BitVector:
        """Pack a boolean array, padding with at least one zero bit so that ``len(bits)`` is a valid position."""
        packed = np.zeros(8 * (len(bits) // 64 + 1), np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        return cls(packed.view("<u8"))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        low_masks = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self.ones_before[word_indices] + np.bitwise_count(
            self.words[word_indices] & low_masks
        )

    def select(self, ranks: np.ndarray, bit: int = 1) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        prefix_counts = (
            self.ones_before
            if bit
            else 64 * np.arange(len(self.ones_before)) - self.ones_before
        )
        word_indices = np.searchsorted(prefix_counts, ranks, "right") - 1
        words = self.words[word_indices] if bit else ~self.words[word_indices]
        remaining_ranks = (ranks - prefix_counts[word_indices]).astype(np.uint8)
        bit_offsets = np.zeros(len(ranks), np.uint8)
        for width in (32, 16, 8, 4, 2, 1):
            low_popcounts = np.bitwise_count(words & (1 << width) - 1)
            in_upper_half = remaining_ranks >= low_popcounts
            shifts = in_upper_half * np.uint8(width)
            remaining_ranks -= in_upper_half * low_popcounts
            bit_offsets += shifts
            words >>= shifts
        return 64 * word_indices + bit_offsets


class PackedInts:
    """Bit-packed integers with a fixed width of at most 57 bits. The first word stores the width."""

    def __init__(self, words: np.ndarray):
        self.words, self.width = words, int(words[0])

    @classmethod
    def of(cls, values: np.ndarray, width: int) -> PackedInts:
        values, bit_offsets = values.astype(np.uint64), 64 + width * np.arange(
            len(values)
        )
        word_indices = bit_offsets >> 6
        shifts = (bit_offsets & 63).astype(np.uint64)
        words = np.zeros(width * len(values) // 64 + 3, "<u8")
        words[0] = width
        np.add.at(words, word_indices, values << shifts)
        np.add.at(words, word_indices + 1, values >> 1 >> 63 - shifts)
        return cls(words)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        unaligned_view = np.ndarray(
            8 * len(self.words) - 7, "<i8", self.words, strides=(1,)
        )
        bit_offsets = 64 + self.width * indices
        return (
            unaligned_view[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self.width) - 1
        )


class EliasFano:
    """Elias-Fano encoding of a non-decreasing sequence, using about 2 + log2(mean gap) bits per value.

    Low bits are bit-packed and high bits are unary-coded.
    """

    def __init__(self, low: PackedInts, high: BitVector):
        self.low, self.high = low, high

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty sequence of non-negative values."""
        width = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        set_positions = (values >> width) + np.arange(len(values))
        high = np.zeros(set_positions[-1] + 1, bool)
        high[set_positions] = True
        return cls(PackedInts.of(values & (1 << width) - 1, width), BitVector.of(high))

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self.high.select(indices) - indices << self.low.width | self.low[indices]

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target. Targets must not exceed the last value."""
        high_bits = targets >> self.low.width
        low_bits = targets & (1 << self.low.width) - 1
        starts = np.where(
            high_bits > 0,
            self.high.select(np.maximum(high_bits - 1, 0), bit=0) - high_bits + 1,
            0,
        )
        ends = self.high.select(high_bits, bit=0) - high_bits
        active = np.flatnonzero(starts < ends)
        while len(active):
            midpoints = (starts[active] + ends[active]) // 2
            below_target = self.low[midpoints] < low_bits[active]
            starts[active[below_target]] = midpoints[below_target] + 1
            ends[active[~below_target]] = midpoints[~below_target]
            active = active[starts[active] < ends[active]]
        return starts
