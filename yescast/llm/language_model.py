"""Score texts with a trigram model trained on the corpus itself and stored as Elias-Fano tries.

The model contains every n-gram and grows with the corpus, so it is never collected or broadcast. It is partitioned
by n-gram suffix into shards of bounded size, and tokens are shuffled to their shard. One task per shard builds
the trie, memory-maps it and scores the tokens. To avoid skew, hot n-grams (too frequent for one shard) are counted
up front and their tokens are partitioned by the preceding context word, so no word or phrase can overload a task.
Like the tokens, scores are shuffled as arrays. They are aggregated one bounded partition of documents at a time.
"""

from __future__ import annotations

import io
import math
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yescast.llm.corpus import deduplicate_by_id
from yescast.llm.ngram_trie import STEPS_PER_DECADE, NgramTrie, quantise
from yescast.llm.shards import (
    slice_by_size,
    sizes_to_offsets,
    is_run_start,
    iter_row_shards,
    splitmix64,
)
from yescast.llm.trigrams import (
    END,
    ORDER,
    CorpusSummary,
    build_shard,
    compute_suffix_keys,
    extract_trigrams,
)
from yescast.runtime import reliable_checkpoint, unique_shared_path, n_cores
from yescast.sources.files import SharedPath

# A task needs about 200 bytes of memory per token in its shard, and 25 per byte in a text block.
SHARD_TOKENS = 700_000
BLOCK_BYTES = 4 * 2**20

# Maximum number of frequent word counts to broadcast. The rest are looked up per shard, so scores are unaffected.
MAX_FREQUENT_WORDS = 2**20

# An n-gram is hot if it fills a quarter of a shard. This is the expected count of such an n-gram in the sample.
_HEAVY_SAMPLE = 32
_OVERVIEW_FILE = "overview.npz"

# One row per block and shard. Words are encoded as ranks in the corpus summary, or -1 for the next hash in ``rare``.
# Each end token carries its text's token count and the base score of the tokens found in the summary.
_TOKENS = (
    "shard bigint, doc_id array<bigint>, training array<boolean>, "
    "w array<int>, v array<int>, u array<int>, rare array<bigint>, n_tokens array<int>, base_score array<double>"
)

# Word count lookups: requests per block and vocabulary partition, and results per vocabulary partition and shard.
_WANTED_WORDS = "part bigint, shard array<int>, key array<bigint>"
_WORD_COUNTS = "shard bigint, key array<bigint>, n array<bigint>"

# Metrics summed over a document's tokens. ``steps`` is the negated score in the trie's quantisation steps.
_TERMS = {
    "n_tokens": "bigint",
    "n_unknown": "bigint",
    "steps": "bigint",
    "base_score": "double",
}
_TOTALS = ", ".join(["doc_id bigint", *map(" ".join, _TERMS.items())])

# Partial sums, one row per shard and document partition. Document ids are delta-encoded.
_COSTS = ", ".join(
    [
        "part bigint, id_gap array<bigint>",
        *(f"{name} array<{dtype}>" for name, dtype in _TERMS.items()),
    ]
)

# Number of consecutive ids assigned to the same partition, which keeps the deltas small.
_ID_RUN = 64


def fit_and_score(
    docs: DataFrame,
    is_training: Column,
    *,
    model_folder: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
    block_bytes: int = BLOCK_BYTES,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Train on the documents (doc_id, text) where ``is_training`` is true, and score every document.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. The result has doc_id,
    ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, and the text's log10 probability under the unigram
    (``base_score``) and trigram (``score``) models. Words are identified by 64-bit hashes. If ``model_folder`` is
    given, it must not exist yet, and the model is saved there for ``score_with_model``.

    A null or empty text has only the end token, and long texts are not truncated. A null ``is_training`` is treated
    as false. With no training documents, every token maps to the unknown word, with probability 1. Rows are
    deduplicated by id (see ``deduplicate_by_id``), and rows with a null id are dropped. Other columns are ignored.
    """
    spark = docs.sparkSession
    corpus = _prepare_corpus(docs, is_training)
    folder = SharedPath(spark, model_folder or unique_shared_path(spark, "tries"))
    if folder.exists():
        raise FileExistsError(folder.uri)
    folder.make_folder()
    uri = folder.uri
    mount_path = folder.mounted()
    save_model = model_folder is not None
    overview, word_counts = _build_corpus_summary(
        corpus,
        *_estimate_tokens_and_shards(corpus, shard_tokens),
        block_bytes,
        max_frequent_words,
    )
    get_summary = _broadcast_summary(spark, overview)

    def build_and_score(tokens: pa.Table, rare_counts: pa.Table) -> pa.Table:
        trigrams, doc_ids, train_mask = _unpack_tokens(tokens, get_summary())
        words = _flatten_column(rare_counts, "key").view(np.uint64)
        counts = _flatten_column(rare_counts, "n")
        encoded = build_shard(trigrams[:, train_mask], get_summary(), words, counts)
        trie_buffer = _store_trie(
            encoded, uri, mount_path, tokens["shard"][0].as_py(), save_model
        )
        return pa.table(
            _compute_costs(
                tokens,
                trigrams,
                doc_ids,
                NgramTrie(trie_buffer),
                get_summary(),
                get_summary().n_shards,
            )
        )

    context_counts = _count_rare_contexts(
        corpus, word_counts, get_summary, overview.n_shards, block_bytes
    )
    if len(overview.words) == overview.n_distinct:
        context_counts = context_counts.limit(0)
    shards = (
        _partition_tokens(corpus, get_summary, block_bytes)
        .groupBy("shard")
        .cogroup(context_counts.groupBy("shard"))
    )
    scores = _totals(shards.applyInArrow(build_and_score, _COSTS), overview)
    if not save_model:
        return scores
    # The summary file is written last, so it also serves as a success marker for the tries.
    scores = reliable_checkpoint(scores)
    summary_buffer = io.BytesIO()
    np.savez(summary_buffer, **vars(overview))
    (folder / _OVERVIEW_FILE).create(summary_buffer.getvalue())
    return scores


def score_with_model(
    docs: DataFrame, model_folder: str, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score documents with a model saved by ``fit_and_score``, returning the same columns."""
    folder = SharedPath(docs.sparkSession, model_folder)
    with np.load(io.BytesIO((folder / _OVERVIEW_FILE).read_bytes())) as saved:
        overview = CorpusSummary(
            **{
                name: values if values.ndim else values.item()
                for name, values in saved.items()
            }
        )
    mount_path = folder.mounted()
    get_summary = _broadcast_summary(docs.sparkSession, overview)
    corpus = _prepare_corpus(docs, F.lit(False))
    _, n_partitions = _estimate_tokens_and_shards(corpus, SHARD_TOKENS)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards, starts, sizes = np.unique(
                batch["shard"], return_index=True, return_counts=True
            )
            for shard, tokens in zip(
                shards, map(batch.slice, starts, sizes), strict=True
            ):
                trie = NgramTrie(_open_trie(model_folder, mount_path, shard))
                for chunk in slice_by_size(
                    pc.list_value_length(tokens["doc_id"]).to_numpy(), SHARD_TOKENS
                ):
                    trigrams, doc_ids, _ = _unpack_tokens(tokens[chunk], get_summary())
                    yield pa.record_batch(
                        _compute_costs(
                            tokens[chunk],
                            trigrams,
                            doc_ids,
                            trie,
                            get_summary(),
                            n_partitions,
                        )
                    )

    # The input may be skewed towards a few model shards, so let Spark split a shard across several tasks.
    tokens = _partition_tokens(corpus, get_summary, block_bytes).hint(
        "rebalance", "shard"
    )
    return _totals(
        tokens.sortWithinPartitions("shard").mapInArrow(score_batches, _COSTS), overview
    )


def _totals(costs: DataFrame, overview: CorpusSummary) -> DataFrame:
    def sum_by_document(rows: pa.Table) -> pa.Table:
        sizes = pc.list_value_length(rows["id_gap"]).to_numpy()
        delta_cumsum = sizes_to_offsets(_flatten_column(rows, "id_gap"))
        doc_ids = delta_cumsum[1:] - np.repeat(
            delta_cumsum[sizes_to_offsets(sizes)[:-1]], sizes
        )
        metrics = pa.table(
            {
                "doc_id": doc_ids,
                **{name: pc.list_flatten(rows[name]) for name in _TERMS},
            }
        )
        sums = metrics.group_by("doc_id", use_threads=False).aggregate(
            [(name, "sum") for name in _TERMS]
        )
        return sums.rename_columns({f"{name}_sum": name for name in _TERMS})

    sums = costs.groupBy("part").applyInArrow(sum_by_document, _TOTALS)
    return sums.selectExpr(
        "doc_id",
        "n_tokens",
        "n_tokens - n_unknown AS n_known",
        f"{overview.n_tokens}L AS train_tokens",
        "base_score",
        f"-steps / {STEPS_PER_DECADE} AS score",
    )


def _broadcast_summary(
    spark: SparkSession, overview: CorpusSummary
) -> Callable[[], CorpusSummary]:
    """Broadcast the corpus summary and return a cached getter, so that each task indexes it only once."""
    broadcast = spark.sparkContext.broadcast(vars(overview))
    cache = {}
    return lambda: cache.setdefault("overview", CorpusSummary(**broadcast.value))


def _prepare_corpus(docs: DataFrame, is_training: Column) -> DataFrame:
    training = F.coalesce(is_training, F.lit(False)).alias("training")
    return deduplicate_by_id(
        docs.where("doc_id IS NOT NULL").select(
            F.col("doc_id").cast("long"), "text", training
        )
    )


def _blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the per-token trigrams, doc_ids and training mask for each block of texts."""
    for block in iter_row_shards(batches, block_bytes):
        trigrams, text_indices = extract_trigrams(block["text"])
        yield trigrams, np.asarray(block["doc_id"])[text_indices], np.asarray(
            block["training"]
        )[text_indices]


def _map_blocks(
    corpus: DataFrame, func: Callable[..., dict], schema: str, block_bytes: int
) -> DataFrame:
    return corpus.mapInArrow(
        lambda batches: (
            pa.record_batch(func(*block)) for block in _blocks(batches, block_bytes)
        ),
        schema,
    )


def _estimate_tokens_and_shards(
    corpus: DataFrame, shard_tokens: int
) -> tuple[int, int]:
    """Estimate the token and shard counts. They only size the tasks, so assuming six bytes per token is enough."""
    estimated_tokens = (
        corpus.selectExpr("sum(1 + coalesce(octet_length(text), 0) DIV 6)").first()[0]
        or 1
    )
    return estimated_tokens, max(
        n_cores(corpus.sparkSession), math.ceil(estimated_tokens / shard_tokens)
    )


def _build_corpus_summary(
    corpus: DataFrame,
    estimated_tokens: int,
    n_shards: int,
    block_bytes: int,
    max_words: int,
) -> tuple[CorpusSummary, DataFrame]:
    """Return the corpus summary and the counts of all training words (key, n)."""
    hot_ngrams, depths = _find_hot_ngrams(
        corpus, estimated_tokens, n_shards, block_bytes
    )
    hot_keys = np.choose(depths - 1, compute_suffix_keys(hot_ngrams))

    def count_ngrams(
        trigrams: np.ndarray, doc_ids: np.ndarray, train_mask: np.ndarray
    ) -> dict:
        word_keys, *ngram_keys = compute_suffix_keys(trigrams[:, train_mask])
        ngram_keys = np.concatenate(ngram_keys)
        ngram_keys = ngram_keys[pd.Index(hot_keys).get_indexer(ngram_keys) >= 0]
        keys, counts = zip(
            *(
                np.unique(hashes, return_counts=True)
                for hashes in (word_keys, ngram_keys)
            ),
            strict=True,
        )
        is_word = np.repeat([True, False], list(map(len, keys)))
        return {
            "key": np.concatenate(keys).view(np.int64),
            "is_word": is_word,
            "n": np.concatenate(counts),
        }

    ngram_counts = _map_blocks(
        corpus.where("training"),
        count_ngrams,
        "key bigint, is_word boolean, n bigint",
        block_bytes,
    )
    ngram_counts = reliable_checkpoint(
        ngram_counts.groupBy("key", "is_word").agg(F.sum("n").alias("n"))
    )
    word_counts = ngram_counts.where("is_word").withColumn(
        "n_digits", F.length(F.bin("n"))
    )
    histogram = sorted(
        word_counts.groupBy("n_digits").agg(F.count("*"), F.sum("n")).collect(),
        reverse=True,
    )
    n_digits, n_words, n_tokens = np.array(histogram, np.int64).reshape(-1, 3).T
    frequent_bins = n_digits[np.cumsum(n_words) <= max_words].tolist()
    frequent_words = word_counts.where(F.col("n_digits").isin(frequent_bins)).select(
        "key", "n"
    )

    def get_counts(keys: np.ndarray, counts_df: DataFrame) -> DataFrame:
        keys_df = corpus.sparkSession.createDataFrame(
            pa.table({"key": np.unique(keys).view(np.int64)})
        )
        return counts_df.join(F.broadcast(keys_df), "key").select("key", "n")

    hot_ngram_words = get_counts(
        hot_ngrams, word_counts.where(~F.col("n_digits").isin(frequent_bins))
    )
    summary_words = (
        frequent_words.union(hot_ngram_words).toArrow().sort_by([("n", "descending")])
    )
    hot_counts = dict(get_counts(hot_keys, ngram_counts).collect())
    overview = CorpusSummary(
        n_shards,
        int(n_tokens.sum()),
        int(n_words.sum()),
        summary_words["key"].to_numpy().view(np.uint64),
        summary_words["n"].to_numpy(),
        hot_ngrams,
        depths,
        np.array(
            [hot_counts.get(key, 0) for key in hot_keys.view(np.int64).tolist()],
            np.int64,
        ),
    )
    return overview, word_counts.select("key", "n")


def _count_rare_contexts(
    corpus: DataFrame,
    word_counts: DataFrame,
    get_summary: Callable[[], CorpusSummary],
    n_shards: int,
    block_bytes: int,
) -> DataFrame:
    """Return each shard's counts for context words missing from the summary. Counts of 1 are implicit and omitted.

    The vocabulary is hash-partitioned into ``n_shards`` partitions. Lookup requests are shuffled as arrays and
    deduplicated, so a shard receives each count once regardless of how many of its tokens need it.
    """

    def build_requests(
        trigrams: np.ndarray, doc_ids: np.ndarray, train_mask: np.ndarray
    ) -> dict:
        depths, token_indices = np.divmod(
            np.flatnonzero(get_summary().ranks(trigrams[1:].ravel()) < 0), len(doc_ids)
        )
        shards = (
            get_summary()
            .route(trigrams[:, token_indices], doc_ids[token_indices])
            .astype(np.int32)
        )
        keys = trigrams[1 + depths, token_indices].view(np.int64)
        return _group_into_arrays("part", keys % n_shards, shard=shards, key=keys)

    def look_up_counts(requests: pa.Table, vocabulary: pa.Table) -> pa.Table:
        keys = vocabulary["key"].to_numpy()
        counts = vocabulary["n"].to_numpy()
        indices = pd.Index(keys).get_indexer(_flatten_column(requests, "key"))
        pairs = np.unique(
            (indices * n_shards + _flatten_column(requests, "shard"))[indices >= 0]
        )
        indices, shards = np.divmod(pairs, n_shards)
        return pa.table(
            _group_into_arrays("shard", shards, key=keys[indices], n=counts[indices])
        )

    requests = _map_blocks(
        corpus.where("training"), build_requests, _WANTED_WORDS, block_bytes
    ).groupBy("part")
    vocabulary = (
        word_counts.where("n > 1")
        .withColumn("part", F.pmod("key", F.lit(n_shards)))
        .groupBy("part")
    )
    return requests.cogroup(vocabulary).applyInArrow(look_up_counts, _WORD_COUNTS)


def _group_into_arrays(
    name: str, group_keys: np.ndarray, **columns: np.ndarray
) -> dict:
    """Return one row per group key, with each column's values collected into an array."""
    order = np.argsort(group_keys, kind="stable")
    offsets = np.append(np.flatnonzero(is_run_start(group_keys[order])), len(order))
    arrays = {
        column: pa.ListArray.from_arrays(offsets, values[order])
        for column, values in columns.items()
    }
    return {name: group_keys[order[offsets[:-1]]], **arrays}


def _flatten_column(rows: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    return np.asarray(pc.list_flatten(rows[name]))


def _find_hot_ngrams(
    corpus: DataFrame, n_tokens: int, n_shards: int, block_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find hot n-grams and their depths by sampling tokens. They affect only partitioning, not scores."""
    sample_interval = max(1, n_tokens // (4 * n_shards * _HEAVY_SAMPLE))

    def sample_trigrams(
        trigrams: np.ndarray, doc_ids: np.ndarray, train_mask: np.ndarray
    ) -> dict:
        hashes = splitmix64(
            splitmix64(doc_ids.view(np.uint64))
            + np.arange(len(doc_ids), dtype=np.uint64)
        )
        return dict(
            zip(
                "wvu",
                trigrams[:, hashes % sample_interval == 0].astype(np.int64),
                strict=True,
            )
        )

    suffixes_expr = f"stack(3, w, {END}L, {END}L, 1L, w, v, {END}L, 2L, w, v, u, 3L) AS (w, v, u, depth)"
    sampled = _map_blocks(
        corpus, sample_trigrams, "w bigint, v bigint, u bigint", block_bytes
    ).selectExpr(suffixes_expr)
    # Safe to collect: at most about 24 n-grams per shard can reach this share of the sample.
    hot_ngrams = (
        sampled.groupBy(*sampled.columns)
        .count()
        .where(f"count >= {_HEAVY_SAMPLE // 2}")
        .drop("count")
    )
    *words, depths = (column.to_numpy() for column in hot_ngrams.toArrow().columns)
    return np.stack(words).view(np.uint64), depths


def _partition_tokens(
    corpus: DataFrame, get_summary: Callable[[], CorpusSummary], block_bytes: int
) -> DataFrame:
    """Pack all tokens into arrays by block and shard. One row per token would be many times the corpus size."""

    def partition_block(
        trigrams: np.ndarray, doc_ids: np.ndarray, train_mask: np.ndarray
    ) -> dict:
        shards = get_summary().route(trigrams, doc_ids)
        order = np.argsort(shards, kind="stable")
        offsets = np.append(np.flatnonzero(is_run_start(shards[order])), len(order))
        ranks = (
            get_summary().ranks(trigrams.T.ravel()).astype(np.int32).reshape(-1, ORDER)
        )
        doc_ends = np.flatnonzero((trigrams[0] == END)[order])
        doc_starts = np.flatnonzero(is_run_start(doc_ids))
        doc_indices = np.searchsorted(doc_starts, order[doc_ends], "right") - 1
        end_offsets = np.searchsorted(doc_ends, offsets)
        doc_sums = {
            "n_tokens": np.diff(doc_starts, append=len(order)).astype(np.int32),
            "base_score": np.add.reduceat(
                get_summary().base_scores[ranks[:, 0]], doc_starts
            ),
        }
        ranks = ranks.take(order, 0)
        positions, depths = np.divmod(np.flatnonzero(ranks < 0), ORDER)
        rare_hashes = pa.ListArray.from_arrays(
            np.searchsorted(positions, offsets),
            trigrams[depths, order[positions]].view(np.int64),
        )
        columns = {
            "doc_id": doc_ids[order],
            "training": train_mask[order],
            **dict(zip("wvu", ranks.T, strict=True)),
        }
        arrays = {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in columns.items()
        }
        arrays["rare"] = rare_hashes
        arrays |= {
            name: pa.ListArray.from_arrays(end_offsets, sums[doc_indices])
            for name, sums in doc_sums.items()
        }
        return {"shard": shards[order[offsets[:-1]]].astype(np.int64), **arrays}

    return _map_blocks(corpus, partition_block, _TOKENS, block_bytes)


def _unpack_tokens(
    rows: pa.RecordBatch | pa.Table, overview: CorpusSummary
) -> tuple[np.ndarray, ...]:
    """Decode rows from ``_partition_tokens`` into trigrams, doc_ids and a training mask."""
    ranks = np.column_stack([_flatten_column(rows, name) for name in "wvu"])
    trigrams = np.empty(ranks.shape, np.uint64)
    trigrams[ranks >= 0], trigrams[ranks < 0] = overview.words[
        ranks[ranks >= 0]
    ], _flatten_column(rows, "rare").view(np.uint64)
    return (
        trigrams.T.copy(),
        _flatten_column(rows, "doc_id"),
        _flatten_column(rows, "training"),
    )


def _compute_costs(
    rows: pa.RecordBatch | pa.Table,
    trigrams: np.ndarray,
    doc_ids: np.ndarray,
    trie: NgramTrie,
    overview: CorpusSummary,
    n_partitions: int,
) -> dict:
    """Score tokens into ``_COSTS`` rows. With many shards, a row per document and shard would approach one per token."""
    counts, steps = trie.look_up(trigrams)
    steps[counts == 0] = quantise(np.log10(overview.word_chances(0)))
    doc_ends = np.flatnonzero(trigrams[0] == END)
    rare_indices = np.flatnonzero(_flatten_column(rows, "w") < 0)
    n_tokens = np.zeros(len(doc_ids), np.int32)
    base_scores = np.zeros(len(doc_ids))
    n_tokens[doc_ends], base_scores[doc_ends] = _flatten_column(
        rows, "n_tokens"
    ), _flatten_column(rows, "base_score")
    base_scores[rare_indices] += np.log10(overview.word_chances(counts[rare_indices]))
    metrics = {
        "n_tokens": n_tokens,
        "n_unknown": counts == 0,
        "steps": -steps,
        "base_score": base_scores,
    }

    # A document never spans blocks, so its tokens are contiguous within a shard.
    doc_starts = np.flatnonzero(is_run_start(doc_ids))
    partitions = splitmix64(
        (doc_ids[doc_starts] // _ID_RUN).view(np.uint64)
    ) % np.uint64(n_partitions)
    order = np.argsort(
        partitions.astype(np.min_scalar_type(n_partitions)), kind="stable"
    )
    partitions = partitions[order].view(np.int64)
    ids = doc_ids[doc_starts[order]]
    sums = {
        name: np.add.reduceat(values, doc_starts)[order]
        for name, values in metrics.items()
    }
    return _group_into_arrays(
        "part",
        partitions,
        id_gap=np.where(is_run_start(partitions), ids, np.diff(ids, prepend=0)),
        **sums,
    )


def _store_trie(
    encoded: pa.Buffer, uri: str, mount_path: str | None, shard: int, save_model: bool
) -> pa.Buffer:
    """Return the trie's buffer, persisting it if ``save_model`` is set. Memory mapping requires a mounted folder."""
    if not mount_path:
        if save_model:
            filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
            with filesystem.open_output_stream(f"{path}/{shard}.trie") as file:
                file.write(encoded)
        return encoded
    with tempfile.TemporaryDirectory(prefix="_draft", dir=mount_path) as temp_dir:
        temp_path = Path(temp_dir, f"{shard}.trie")
        temp_path.write_bytes(encoded)
        with pa.memory_map(
            str(
                temp_path.replace(Path(mount_path, temp_path.name))
                if save_model
                else temp_path
            )
        ) as file:
            return file.read_buffer()


def _open_trie(uri: str, mount_path: str | None, shard: int) -> pa.Buffer:
    local_source = pyarrow.fs.LocalFileSystem(use_mmap=True), mount_path
    filesystem, path = (
        local_source if mount_path else pyarrow.fs.FileSystem.from_uri(uri)
    )
    with filesystem.open_input_file(f"{path}/{shard}.trie") as file:
        return file.read_buffer()
