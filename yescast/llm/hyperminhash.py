"""Shingle sets and HyperMinHash sketches (Yu and Weber, 2017) for the texts in a shard.

The top byte of a shingle's hash selects one of 256 buckets. Each bucket's 16-bit register encodes the minimum
hash remainder in that bucket: the leading-zero count plus one, followed by the ten bits after the first set bit.
The register of an empty bucket is 0.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from yescast.llm.shards import (
    TokenizedShard,
    sizes_to_offsets,
    is_run_start,
    splitmix64,
    expand_runs,
)

BUCKET_BITS, MANTISSA_BITS = 8, 10
N_BUCKETS = 1 << BUCKET_BITS

# Number of standard errors an estimate must fall below the threshold for a pair to skip the exact check.
SAFETY_MARGIN = 5

# Remainders are truncated so that a float64 can represent them exactly.
_REMAINDER_BITS = 53


@dataclass(frozen=True)
class ShingleSets:
    """Distinct shingles per text as sorted 64-bit hashes. Text ``t`` spans ``hashes[bounds[t] : bounds[t + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleSets:
        """Build word shingle sets. A text shorter than one shingle yields one shingle, or none if it has no words."""
        words = TokenizedShard.of(texts)
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], shingle_size), 0)
        n_windows = len(padded) - shingle_size + 1
        rolling_hashes = np.zeros(n_windows, np.uint64)
        for offset in range(shingle_size):
            rolling_hashes = splitmix64(
                rolling_hashes + padded[offset : offset + n_windows]
            )

        sizes = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
        text_indices, positions = expand_runs(sizes)
        hashes = rolling_hashes[
            words.bounds[text_indices] + shingle_size * text_indices + positions
        ]
        for start, end in pairwise(sizes_to_offsets(sizes).tolist()):
            hashes[start:end].sort()
        distinct = is_run_start(text_indices, hashes)
        return cls(
            hashes[distinct],
            np.searchsorted(text_indices[distinct], np.arange(len(texts) + 1)),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def __getitem__(self, text_idx: int) -> np.ndarray:
        return self.hashes[self.bounds[text_idx] : self.bounds[text_idx + 1]]

    def digests(self) -> np.ndarray:
        """Return two 64-bit checksums per text that fingerprint its shingle set."""
        cumsums = (
            np.append(np.uint64(0), np.cumsum(terms))
            for terms in (self.hashes, splitmix64(~self.hashes))
        )
        return np.column_stack([np.diff(cumsum[self.bounds]) for cumsum in cumsums])

    def registers(self) -> np.ndarray:
        """Return the HyperMinHash sketches, one row of registers per text."""
        buckets = (self.hashes >> 64 - BUCKET_BITS).view(np.int64)
        register_indices = (
            np.repeat(np.arange(len(self.sizes)) * N_BUCKETS, self.sizes) + buckets
        )
        is_bucket_min = is_run_start(register_indices)
        remainders = (
            self.hashes[is_bucket_min] << BUCKET_BITS >> 64 - _REMAINDER_BITS | 1
        )
        fractions, exponents = np.frexp(remainders.astype(np.float64))
        mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
        registers = np.zeros(len(self.sizes) * N_BUCKETS, np.uint16)
        registers[register_indices[is_bucket_min]] = (
            _REMAINDER_BITS - exponents + 1 << MANTISSA_BITS | mantissas
        )
        return registers.reshape(-1, N_BUCKETS)


def band_width(threshold: float, max_miss_rate: float) -> int:
    """Return the widest LSH band, in registers, with a false negative rate within the limit at the threshold."""
    widths = range(1, N_BUCKETS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (N_BUCKETS // width) <= max_miss_rate
        ),
        default=1,
    )


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Return one LSH key per band of each sketch.

    Sketches are densified first: each empty bucket copies the first non-empty bucket in its own fixed random probe
    order. Short texts therefore collide in a band as often as long ones, and never because of shared empty buckets.
    """
    densified = registers.copy()
    probe_order = np.argsort(
        splitmix64(np.arange(1, N_BUCKETS**2 + 1, dtype=np.uint64)).reshape(
            N_BUCKETS, -1
        )
    )
    rows, buckets = np.nonzero(registers == 0)
    for probe in probe_order.T:
        densified[rows, buckets] = fill_values = registers[rows, probe[buckets]]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]

    n_bands = N_BUCKETS // width
    keys = splitmix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for start in range(0, width * n_bands, n_bands):
        keys = splitmix64(keys + densified[:, start : start + n_bands])
    return keys.view(np.int64)


def expected_collisions(sizes_a: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between sketches of disjoint sets of the given sizes.

    A bucket's minimum is approximately exponentially distributed. Each leading-zero count covers a power-of-two
    range, which the mantissa splits into equal intervals.
    """
    rate_a = sizes_a / N_BUCKETS
    rate_b = sizes_b / N_BUCKETS
    scales = 0.5 ** np.arange(1, 33)
    survival = np.exp(-np.outer(rate_a + rate_b, scales))
    return (
        N_BUCKETS
        * rate_a
        * rate_b
        / (rate_a + rate_b)
        * ((survival - survival**2) @ scales)
        / (1 << MANTISSA_BITS)
    )


def estimate_jaccard(
    a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray
) -> np.ndarray:
    """Estimate row-wise Jaccard similarity as the fraction of used buckets that match, corrected for collisions."""
    n_used = np.count_nonzero(a | b, axis=1)
    return (
        n_used
        - np.count_nonzero(a != b, axis=1)
        - expected_collisions(sizes_a, sizes_b)
    ) / n_used


def may_reach_threshold(
    a: np.ndarray,
    b: np.ndarray,
    sizes_a: np.ndarray,
    sizes_b: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return a mask of the sketch pairs whose true Jaccard similarity could reach the threshold."""
    smaller = np.minimum(sizes_a, sizes_b)
    larger = np.maximum(sizes_a, sizes_b)
    tolerance = SAFETY_MARGIN * math.sqrt(
        threshold * (1 - threshold) / N_BUCKETS
    ) + 0.5 / np.minimum(larger, N_BUCKETS)
    # Each mismatched bucket implies at least one shingle in the symmetric difference.
    n_unshared = np.maximum(np.count_nonzero(a != b, axis=1), larger - smaller)
    upper_bound = (smaller + larger - n_unshared) / (smaller + larger + n_unshared)
    return (upper_bound >= threshold - 1e-9) & (
        estimate_jaccard(a, b, sizes_a, sizes_b) >= threshold - tolerance
    )
