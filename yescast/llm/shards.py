"""Utilities for splitting a task's texts into size-bounded shards and tokenizing them with vectorized operations."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Small enough for a shard's working arrays to fit in the CPU cache.
SHARD_BYTES = 2**20

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes in a character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_text_shards(
    texts: pa.Array, shard_bytes: int = SHARD_BYTES
) -> Iterator[slice]:
    """Yield size-bounded slices of ``texts`` without splitting any text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), shard_bytes)


def iter_row_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int = SHARD_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into shards bounded by the byte size of the ``text`` column."""
    return (
        batch[shard]
        for batch in batches
        for shard in iter_text_shards(batch["text"], shard_bytes)
    )


def per_text(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    shard_bytes: int = SHARD_BYTES,
) -> Column:
    """Apply ``func`` to each shard of texts in an Arrow UDF. It must return one value per text.

    Only the ``text`` column leaves the JVM, with invalid UTF-8 bytes replaced by U+FFFD.
    """

    def map_shards(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[shard]) for shard in iter_text_shards(texts, shard_bytes)]
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    return F.arrow_udf(map_shards, result_type).asNondeterministic()(
        F.make_valid_utf8("text")
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - sizes_to_offsets(sizes)[run_ids]


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and every row that differs from the previous one."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def batch_indices_by_step(positions: np.ndarray) -> list[np.ndarray]:
    """Treat runs of consecutive positions as sequences, and return the active sequences' row indices at each step.

    Sequences are sorted longest first, so those that continue are always at the front of a batch.
    """
    starts = np.flatnonzero(is_run_start(positions - np.arange(len(positions))))
    lengths = np.diff(starts, append=len(positions))
    starts = starts[np.argsort(-lengths)]
    batch_sizes = len(starts) - np.cumsum(np.bincount(lengths))[:-1]
    return [starts[:n] + step for step, n in enumerate(batch_sizes)]


def group_by_text(values: pa.Array, text_ids: np.ndarray, n_texts: int) -> pa.ListArray:
    """Group values into one list per text. The values must already be sorted by text index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(text_ids, np.arange(n_texts + 1)).astype(np.int32), values
    )


def make_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit permutation in which every input bit affects all output bits."""
    mixed = values ^ values >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def replace_spans(text: str, spans: Iterable[tuple[int, int, str]]) -> str:
    """Replace spans, which must be sorted by start. Overlapping spans are merged and use the first replacement."""
    parts, cursor = [], 0
    for start, end, replacement in spans:
        if start >= cursor:
            parts += text[cursor:start], replacement
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


@dataclass(frozen=True)
class TokenizedShard:
    """A shard's words, stored as byte ranges into its concatenated, newline-terminated texts.

    Text ``t`` starts at byte ``text_starts[t]`` and contains words ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_bytes: bytes = NON_SPACE, *, lower: bool = True
    ) -> TokenizedShard:
        """Tokenize texts into runs of ``word_bytes``, optionally lowercasing A-Z first. Null texts have no words."""
        empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, newline
        )
        text_starts = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
        data = (
            terminated.buffers()[2][: text_starts[-1]].to_pybytes()
            if len(texts)
            else b""
        )
        data = data.lower() if lower else data
        offsets = np.flatnonzero(
            np.diff(np.frombuffer(data.translate(word_bytes), bool), prepend=False)
        )
        starts = offsets[0::2].copy()
        ends = offsets[1::2].copy()
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def text_nos(self) -> np.ndarray:
        """Return the text index of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def numbered(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_string(), len(offsets) - 1, buffers
        )
        encoded = words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading eight bytes at a time."""
        chunks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = ends - starts
            return splitmix64(
                splitmix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64)
            )

        hashes = hash_chunks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        run_ids, chunk_idx = expand_runs(
            (self.ends[long_words] - self.starts[long_words] - 1) // 8
        )
        word_idx = long_words[run_ids]
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(
                self.starts[word_idx] + 8 * (chunk_idx + 1), self.ends[word_idx]
            ),
        )
        return hashes

    def code_points(self, offsets: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the shard to character offsets within each text."""
        if not offsets.size:
            return offsets
        continuations = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        starts = self.text_starts[text_ids]
        return (
            offsets
            - starts
            - (
                np.searchsorted(continuations, offsets)
                - np.searchsorted(continuations, starts)
            )
        )
