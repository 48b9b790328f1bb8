"""An Elias-Fano encoded n-gram trie (Pibiri and Venturini, 2017) with zero-copy reads from a single buffer.

N-grams are stored in reverse order, with the predicted word first and then its context. Each level's nodes are
sorted by parent and then by word. A level is encoded as two monotone sequences: the pointers from each parent to
its first child, and the children's word ids, each offset by the last entry before its parent's range.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from yescast.llm.bits import BitVector, EliasFano, PackedInts
from yescast.llm.shards import sizes_to_offsets, is_run_start

# Log10 values from -16 to 16 are quantised to 12 bits. Every shard uses the same grid, so scores do not
# depend on how the model is sharded.
VALUE_BITS = 12
STEPS_PER_DECADE = 128
_ZERO_STEP = 1 << VALUE_BITS - 1


@dataclass(frozen=True)
class TrieLevel:
    """The nodes at one trie depth, sorted by parent and word id, with their log10 values."""

    parents: np.ndarray
    word_nos: np.ndarray
    values: np.ndarray


def quantise(values: np.ndarray | float) -> np.ndarray:
    """Quantise log10 values to integer grid steps."""
    return np.rint(values * STEPS_PER_DECADE).clip(-_ZERO_STEP, _ZERO_STEP - 1).astype(np.int64)


def encode_trie(vocabulary: np.ndarray, counts: np.ndarray, values: np.ndarray, levels: Sequence[TrieLevel]) -> pa.Buffer:
    """Encode the sorted word hashes, their counts and values, and the deeper levels as an Arrow IPC file."""

    def encode_elias_fano(numbers: np.ndarray) -> list[np.ndarray]:
        sequence = EliasFano.of(numbers)
        return [sequence.low.words, sequence.high.words]

    def pack_quantised(numbers: np.ndarray) -> np.ndarray:
        return PackedInts.of(quantise(numbers) + _ZERO_STEP, VALUE_BITS).words

    parts, n_parents = [vocabulary, *encode_elias_fano(sizes_to_offsets(counts)), pack_quantised(values)], len(vocabulary)
    for level in levels:
        deltas = np.where(is_run_start(level.parents), level.word_nos + 1, np.diff(level.word_nos, prepend=0))
        pointers = sizes_to_offsets(np.bincount(level.parents, minlength=n_parents))
        parts += *encode_elias_fano(pointers), *encode_elias_fano(sizes_to_offsets(deltas)), pack_quantised(level.values)
        n_parents = len(level.parents)

    batch, sink = pa.record_batch({"part": pa.array(parts, pa.large_list(pa.uint64()))}), pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue()


class NgramTrie:
    """A view over the buffer returned by ``encode_trie``. The levels are never unpacked or copied."""

    def __init__(self, encoded: pa.Buffer):
        parts = (part.values.to_numpy() for part in pa.ipc.open_file(encoded).get_batch(0)["part"])

        def read_elias_fano(low_bits: np.ndarray) -> EliasFano:
            return EliasFano(PackedInts(low_bits), BitVector(next(parts)))

        self.vocabulary = pd.Index(next(parts), copy=False)
        self.counts_before, self.word_values = read_elias_fano(next(parts)), PackedInts(next(parts))
        self.levels = [(read_elias_fano(low_bits), read_elias_fano(next(parts)), PackedInts(next(parts))) for low_bits in parts]

    def look_up(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word's count and the longest match's quantised value for each n-gram.

        ``ngrams`` holds one reversed n-gram per column. The value is undefined where the count is 0.
        """
        word_ids = self.vocabulary.get_indexer(ngrams.ravel()).reshape(ngrams.shape)
        counts, steps = np.zeros((2, ngrams.shape[1]), np.int64)
        active = np.flatnonzero(word_ids[0] >= 0)
        node_indices, nodes = pd.factorize(word_ids[0, active], sort=True)
        counts[active] = (self.counts_before[nodes + 1] - self.counts_before[nodes])[node_indices]
        steps[active] = self.word_values[nodes][node_indices]

        for (pointers, children, values), level_word_ids in zip(self.levels, word_ids[1:], strict=True):
            lower_bounds, upper_bounds = children[pointers[nodes]], children[pointers[nodes + 1]]
            targets = lower_bounds[node_indices] + level_word_ids[active] + 1
            in_range = (level_word_ids[active] >= 0) & (targets <= upper_bounds[node_indices])
            targets, target_indices = np.unique(targets[in_range], return_inverse=True)
            positions = children.successor(targets)
            is_match = (children[positions] == targets)[target_indices]
            active, nodes, node_indices = active[in_range][is_match], positions - 1, target_indices[is_match]
            steps[active] = values[nodes][node_indices]
        return counts, steps - _ZERO_STEP
