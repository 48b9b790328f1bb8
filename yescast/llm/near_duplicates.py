"""Cluster near-duplicate documents using HyperMinHash sketches.

1. Sketch every text and deduplicate texts with identical shingle sets.
2. Assign similar texts to the same buckets by LSH banding of the registers.
3. Compare each bucket member with the bucket's pivot. This takes linear time and connects nearly every cluster.
4. If a bucket's other members still span multiple components, compare them across components in tiles of bounded
   size. This preserves connectivity within a bucket without capping its size or processing it in a single task.

Pairs are first filtered on their sketches, and candidates that might reach the threshold are verified on the full
shingle sets. Tiles never emit their pairs, only the members whose texts are needed and then the components to merge.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yescast.llm.components import connected_components
from yescast.llm.corpus import deduplicate_by_id
from yescast.llm.hyperminhash import (
    N_BUCKETS,
    ShingleSets,
    band_keys,
    band_width,
    may_reach_threshold,
)
from yescast.llm.shards import (
    SHARD_BYTES,
    slice_by_size,
    per_text,
    make_struct_array,
    expand_runs,
)
from yescast.operators.lookup import skew_safe_join, broadcast_if_small
from yescast.runtime import reliable_checkpoint

# A tile compares two blocks of a bucket. These are the approximate member and shingle limits per block.
BLOCK_MEMBERS = 64
BLOCK_SHINGLES = 250_000

_TILE = ("bucket", "low", "high")
_PAIRS_AT_ONCE = 30_000
_SHINGLES_AT_ONCE = 8192


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings: texts match if the Jaccard similarity of their shingle sets is at least ``min_percent``.

    A shingle is ``shingle_words`` consecutive words, split on ASCII whitespace with A-Z lowercased. ``max_miss``
    bounds the probability that a pair exactly at the threshold shares no bucket; this false negative rate drops
    steeply for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    max_miss: float = 1e-5

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "A shingle needs a word, and min_percent must lie between 1 and 100"
            )

    @property
    def threshold(self) -> float:
        return self.min_percent / 100

    @property
    def band_width(self) -> int:
        return band_width(self.threshold, self.max_miss)

    def is_reached(self, n_shared: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return 100 * n_shared >= self.min_percent * (size_sums - n_shared)


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Cluster (doc_id, text) rows and return doc_id, n_shingles, component_id and kept for each document.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true only for that document. A
    text shorter than a shingle counts as one shingle. Texts that are null or have no words have no shingles and
    never match; long texts are not truncated. Rows are deduplicated by id (see ``deduplicate_by_id``). Rows with a
    null id never match, have a null component and are kept. Other columns are ignored. Empty input gives an empty
    result.
    """
    return _cluster(
        deduplicate_by_id(docs.select("doc_id", "text")), similarity, block_members
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unmodified row per cluster: the one that ``cluster_near_duplicates`` marks as kept."""
    docs = deduplicate_by_id(docs)
    clusters = _cluster(docs.select("doc_id", "text"), similarity, BLOCK_MEMBERS)
    duplicate_ids = broadcast_if_small(clusters.where("NOT kept").select("doc_id"))
    return (
        docs.select("doc_id", F.struct("*").alias("row"))
        .join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
    )


def _cluster(
    docs: DataFrame, similarity: SimilarityConfig, block_members: int
) -> DataFrame:
    all_sketches = reliable_checkpoint(_compute_sketches(docs, similarity))
    eligible = all_sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    exact_duplicates = _pair_with_pivot(
        eligible.select("doc_id", "digest"), "digest"
    ).drop("digest")
    members = _pair_with_pivot(
        _assign_lsh_buckets(
            eligible.join(exact_duplicates, "doc_id", "left_anti"), similarity
        ),
        "bucket",
    )

    # Only documents that share a bucket need further comparison.
    candidate_ids = broadcast_if_small(
        members.selectExpr("explode(array(doc_id, pivot)) AS doc_id").distinct()
    )
    sketches = reliable_checkpoint(
        eligible.drop("digest").join(candidate_ids, "doc_id", "left_semi")
    )
    texts = reliable_checkpoint(docs.join(candidate_ids, "doc_id", "left_semi"))

    components = connected_components(
        _verify_pairs(
            _find_pivot_candidates(members, sketches, similarity), texts, similarity
        )
    )
    tile_candidates = _find_tile_candidates(
        _build_tiles(members.drop("pivot"), components, sketches, block_members),
        similarity,
    )
    components = connected_components(
        components.union(_verify_tile_candidates(tile_candidates, texts, similarity))
    )

    doc_pivots = all_sketches.select("doc_id", "n_shingles").join(
        exact_duplicates, "doc_id", "left"
    )
    labelled = _with_component_id(
        doc_pivots.withColumn("pivot", F.coalesce("pivot", "doc_id")),
        components,
        "pivot",
    )
    return labelled.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_shard(texts: pa.Array) -> pa.Array:
        sets = ShingleSets.of(texts, similarity.shingle_words)
        return make_struct_array(
            n_shingles=sets.sizes,
            digest=_as_bytes(sets.digests()),
            registers=_as_bytes(sets.registers()),
        )

    sketch = per_text(
        sketch_shard, "n_shingles bigint, digest binary, registers binary"
    )
    return docs.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")


def _assign_lsh_buckets(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_bucket_keys(registers: pa.Array) -> pa.Array:
        keys = band_keys(_as_registers(registers), similarity.band_width)
        return pa.FixedSizeListArray.from_arrays(keys.ravel(), keys.shape[1]).cast(
            pa.list_(pa.int64())
        )

    return sketches.select(
        "doc_id",
        F.explode(F.arrow_udf(compute_bucket_keys, "array<bigint>")("registers")).alias(
            "bucket"
        ),
    )


def _pair_with_pivot(df: DataFrame, key: str) -> DataFrame:
    """Add the smallest doc_id for each key as ``pivot`` and return only the non-pivot rows."""
    pivots = (
        df.groupBy(key)
        .agg(F.min("doc_id").alias("pivot"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    return reliable_checkpoint(
        skew_safe_join(df, pivots, key, "inner").where("doc_id <> pivot")
    )


def _with_component_id(df: DataFrame, components: DataFrame, node: str) -> DataFrame:
    joined = df.join(components.toDF(node, "component_id"), node, "left")
    return joined.withColumn("component_id", F.coalesce("component_id", node))


def _join_pair_documents(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Join the columns of both documents onto each pair (a, b).

    The potentially skewed side is joined last: by then the rows are wide, so adaptive query execution splits
    the skewed partitions by size.
    """
    for side in "ab":
        pairs = pairs.join(
            docs.toDF(side, *(f"{name}_{side}" for name in docs.columns[1:])), side
        )
    return pairs


def _find_pivot_candidates(
    members: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def is_candidate(
        a: pa.Array, b: pa.Array, sizes_a: pa.Array, sizes_b: pa.Array
    ) -> pa.Array:
        sizes = sizes_a.to_numpy(), sizes_b.to_numpy()
        return pa.array(
            may_reach_threshold(
                _as_registers(a), _as_registers(b), *sizes, similarity.threshold
            )
        )

    pairs = _join_pair_documents(
        members.selectExpr("doc_id AS a", "pivot AS b").distinct(), sketches
    )
    condition = F.arrow_udf(is_candidate, "boolean")(
        "registers_a", "registers_b", "n_shingles_a", "n_shingles_b"
    )
    return pairs.where(condition).select("a", "b")


def _verify_pairs(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs (a, b) whose full shingle sets meet the similarity threshold."""

    def is_match(texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
        shards = slice_by_size(pc.binary_length(texts_a).to_numpy(), SHARD_BYTES)
        return pa.array(
            np.concatenate(
                [
                    _meets_similarity_threshold(
                        texts_a[shard], texts_b[shard], similarity
                    )
                    for shard in shards
                ]
            )
        )

    return (
        _join_pair_documents(candidates, texts)
        .where(F.arrow_udf(is_match, "boolean")("text_a", "text_b"))
        .select("a", "b")
    )


def _meets_similarity_threshold(
    texts_a: pa.Array, texts_b: pa.Array, similarity: SimilarityConfig
) -> np.ndarray:
    texts = pa.concat_arrays([texts_a, texts_b]).dictionary_encode()
    sets = ShingleSets.of(texts.dictionary, similarity.shingle_words)
    pairs = texts.indices.to_numpy().reshape(2, -1).T
    n_shared = np.array(
        [
            len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            for a, b in pairs.tolist()
        ]
    )
    return similarity.is_reached(n_shared, sets.sizes[pairs].sum(axis=1))


def _build_tiles(
    members: DataFrame, components: DataFrame, sketches: DataFrame, block_members: int
) -> DataFrame:
    """Split multi-component buckets into tiles, returning one row per block pair with the members of both blocks.

    A bucket's largest component gets its own blocks, which are never paired with each other. A cluster of
    duplicates mixed with a few unrelated documents therefore takes linear time.
    """
    weight_expr = f"least(1 + n_shingles * {block_members} DIV {BLOCK_SHINGLES}, {block_members}) AS room"
    members = members.join(
        _with_component_id(
            sketches.selectExpr("doc_id", weight_expr), components, "doc_id"
        ),
        "doc_id",
    )
    component_weights = members.groupBy("bucket", "component_id").agg(
        F.sum("room").alias("room")
    )
    buckets = component_weights.groupBy("bucket").agg(
        F.expr("sum(room) AS room"), F.expr("max(struct(room, component_id)) AS top")
    )
    mixed_buckets = buckets.where("room > top.room").selectExpr(
        "bucket",
        "top.component_id AS largest",
        f"ceil((room - top.room) / {block_members}) AS n_minor",
        f"ceil(top.room / {block_members}) AS n_major",
    )
    block_expr = "if(component_id = largest, n_minor + pmod(xxhash64(doc_id), n_major), pmod(xxhash64(doc_id), n_minor))"
    n_partners_expr = "n_minor + if(component_id = largest, 0, n_major)"
    member = F.struct("doc_id", "component_id", "block", "n_shingles", "registers")
    return (
        skew_safe_join(members, mixed_buckets, "bucket", "inner")
        .join(sketches, "doc_id")
        .selectExpr("*", f"{block_expr} AS block", f"{n_partners_expr} AS n_partners")
        .groupBy("bucket", "block", "n_partners")
        .agg(F.collect_list(member).alias("members"))
        .selectExpr("*", "explode(sequence(0, n_partners - 1)) AS partner")
        .groupBy(
            "bucket",
            F.least("block", "partner").alias("low"),
            F.greatest("block", "partner").alias("high"),
        )
        .agg(F.flatten(F.collect_list("members")).alias("members"))
    )


def _find_tile_candidates(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each tile's members (doc_id, component_id) whose sketches suggest a match in another component."""

    def screen_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in slice_by_size(
                batch["members"].value_lengths().to_numpy() ** 2 // 2, _PAIRS_AT_ONCE
            ):
                yield _screen_tiles(batch[shard], similarity)

    schema = (
        tiles.select(*_TILE, F.inline("members"))
        .select(*_TILE, "doc_id", "component_id")
        .schema
    )
    return tiles.mapInArrow(screen_batches, schema.toNullable())


def _screen_tiles(
    tiles: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    members = tiles["members"].flatten()
    n_members = tiles["members"].value_lengths().to_numpy()
    components, blocks, sizes = (
        np.asarray(members.field(name))
        for name in ("component_id", "block", "n_shingles")
    )
    registers, (tile_indices, positions) = _as_registers(
        members.field("registers")
    ), expand_runs(n_members)
    buckets, low_blocks, high_blocks = (
        tiles[name].to_numpy()[tile_indices] for name in _TILE
    )
    a, offsets = expand_runs(n_members[tile_indices] - positions - 1)
    b = a + offsets + 1

    needs_comparison = (components[a] != components[b]) & (
        (low_blocks == high_blocks)[a] | (blocks[a] != blocks[b])
    )
    a = a[needs_comparison]
    b = b[needs_comparison]
    keys = band_keys(registers, similarity.band_width)
    # Compare a pair that shares multiple buckets only in the first one.
    is_first_bucket = keys[a, (keys[a] == keys[b]).argmax(axis=1)] == buckets[a]
    a, b = a[is_first_bucket], b[is_first_bucket]
    is_candidate = may_reach_threshold(
        registers[a], registers[b], sizes[a], sizes[b], similarity.threshold
    )
    columns = [
        buckets,
        low_blocks,
        high_blocks,
        members.field("doc_id"),
        members.field("component_id"),
    ]
    return pa.record_batch(columns, [*_TILE, "doc_id", "component_id"]).take(
        np.union1d(a[is_candidate], b[is_candidate])
    )


def _verify_tile_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidates on full shingle sets, returning only the edges (a, b) each tile needs to merge components."""

    def merge_components(tile: pa.Table) -> pa.Table:
        sets = ShingleSets.of(tile["text"].combine_chunks(), similarity.shingle_words)
        components, initial_labels = np.unique(
            tile["component_id"], return_inverse=True
        )
        adjacency = similarity.is_reached(
            _compute_intersection_sizes(sets), sets.sizes + sets.sizes[:, None]
        ) | (initial_labels == initial_labels[:, None])
        labels = initial_labels
        while (
            (new_labels := np.where(adjacency, labels, len(initial_labels)).min(axis=1))
            < labels
        ).any():
            labels = new_labels
        edges = components[
            np.unique(
                np.stack([initial_labels, labels])[:, initial_labels != labels], axis=1
            )
        ]
        return pa.table(
            [pa.array(endpoints, tile["component_id"].type) for endpoints in edges],
            ["a", "b"],
        )

    schema = texts.selectExpr("doc_id AS a", "doc_id AS b").schema.toNullable()
    return (
        candidates.join(texts, "doc_id")
        .groupBy(*_TILE)
        .applyInArrow(merge_components, schema)
    )


def _compute_intersection_sizes(sets: ShingleSets) -> np.ndarray:
    """Compute all pairwise intersection sizes by multiplying the sets' incidence matrix by its transpose."""
    set_indices, (shingle_indices, shingles) = expand_runs(sets.sizes)[0], pd.factorize(
        sets.hashes
    )
    counts = np.zeros((len(sets.sizes),) * 2, np.int64)
    for start in range(0, len(shingles), _SHINGLES_AT_ONCE):
        in_batch = shingle_indices // _SHINGLES_AT_ONCE == start // _SHINGLES_AT_ONCE
        incidence = np.zeros(
            (len(counts), min(_SHINGLES_AT_ONCE, len(shingles) - start)), np.float32
        )
        incidence[set_indices[in_batch], shingle_indices[in_batch] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts


def _as_bytes(matrix: np.ndarray) -> pa.Array:
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix)]
    ).cast(pa.binary())


def _as_registers(rows: pa.Array) -> np.ndarray:
    fixed_width = rows.cast(pa.binary(2 * N_BUCKETS))
    registers = np.frombuffer(
        fixed_width.buffers()[1],
        np.uint16,
        len(fixed_width) * N_BUCKETS,
        2 * N_BUCKETS * fixed_width.offset,
    )
    return registers.reshape(-1, N_BUCKETS)
