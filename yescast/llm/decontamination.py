"""Find and remove benchmark passages in training documents.

Each task splits its documents into shards and builds an FM-index per shard. The benchmark's word windows are
matched by backward search, and their occurrences are located and merged into removal spans. The benchmark
is broadcast in size-bounded blocks; if it fits in a single block, no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yescast.llm.corpus import unique_column_name, replace_text
from yescast.llm.fm_index import FmIndex
from yescast.llm.shards import (
    TokenizedShard,
    byte_class,
    group_by_text,
    per_text,
    make_struct_array,
    expand_runs,
)
from yescast.operators.lookup import skew_safe_join, broadcast_if_small
from yescast.operators.ordering import with_running_aggregates

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

# Building an index takes about 25 times the size of the input text in memory.
INDEX_SHARD_BYTES = 2 * 2**20
BENCHMARK_BLOCK_BYTES = 16 * 2**20

_WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_TEXT_END, _FIRST_WORD = 1, 2
_POSITION_SCHEMA = "struct<word bigint, character bigint, byte bigint>"
_SPANS_SCHEMA = f"array<struct<start {_POSITION_SCHEMA}, end {_POSITION_SCHEMA}>>"

_MERGE_SPANS_EXPR = f"""
    aggregate(sort_array(concat(found.spans, more.spans)), CAST(array() AS {_SPANS_SCHEMA}), (merged, span) -> CASE
        WHEN size(merged) = 0 OR span.start.word > element_at(merged, -1).end.word THEN array_append(merged, span)
        ELSE array_append(slice(merged, 1, size(merged) - 1), named_struct(
            'start', element_at(merged, -1).start, 'end', greatest(element_at(merged, -1).end, span.end)))
    END)
"""


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    shard_bytes: int = INDEX_SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Annotate each row with the overlap between its ``text`` and a benchmark of (item_id, text) rows.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is any
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. The added columns are:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a matching window,
    - ``spans``: the runs of matched words, as character (start, end) and word (first_word, end_word) offsets,
    - ``item_ids``: the IDs of the items with a matching window, as sorted strings,
    - ``contaminated``: whether at least one word, and at least ``min_hit_percent`` percent of all words, matched.

    Null and empty texts have no words in either input, and an empty benchmark matches nothing. A text longer than
    a shard is indexed without splitting. Duplicate documents each get a result, duplicate items count once, and a
    null item_id is treated as ''. Existing columns with the names above are replaced; all others pass through.
    """
    matches_col = unique_column_name(docs, "found")
    matches = F.col(matches_col)
    outputs = {
        "n_words": matches["n_words"],
        "n_hit": _count_hit_words(matches),
        "spans": F.transform(matches["spans"], _to_output_span),
        "item_ids": F.sort_array(F.array_distinct(matches["item_ids"])),
        "contaminated": _is_contaminated(matches, min_hit_percent),
    }
    return (
        _with_matches(
            docs, matches_col, benchmark, window_words, shard_bytes, block_bytes
        )
        .withColumns(outputs)
        .drop(matches_col)
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    shard_bytes: int = INDEX_SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Drop documents that ``find_overlaps`` flags as contaminated and remove matched spans from the rest.

    The output has the same columns as ``docs``. Texts with no matched spans, including nulls, are unchanged.
    """
    matches_col = unique_column_name(docs, "found")
    matches = F.col(matches_col)
    annotated_df = _with_matches(
        docs, matches_col, benchmark, window_words, shard_bytes, block_bytes
    )
    cleaned_text = F.when(
        F.size(matches["spans"]) > 0, _remove_spans(matches["spans"])
    ).otherwise(F.col("text"))
    return replace_text(
        annotated_df.where(~_is_contaminated(matches, min_hit_percent)), cleaned_text
    ).drop(matches_col)


def _to_output_span(span: Column) -> Column:
    char_offsets = span.start.character.alias("start"), span.end.character.alias("end")
    return F.struct(
        *char_offsets,
        span.start.word.alias("first_word"),
        span.end.word.alias("end_word"),
    )


def _count_hit_words(matches: Column) -> Column:
    return F.aggregate(
        matches["spans"],
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end.word - span.start.word,
    )


def _is_contaminated(matches: Column, min_hit_percent: int) -> Column:
    return (_count_hit_words(matches) > 0) & (
        100 * _count_hit_words(matches) >= min_hit_percent * matches["n_words"]
    )


def _remove_spans(spans: Column) -> Column:
    """Concatenate the text outside the spans. Slices by byte, since character offsets lack constant-time access."""
    text = F.make_valid_utf8("text")
    starts = F.array_prepend(spans.end.byte, 0)
    ends = F.array_append(spans.start.byte, F.octet_length(text))

    def extract_segments(data: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: data.substr(start + 1, end - start).cast("string"),
        )

    return F.concat_ws(
        "", F.transform(F.array(text.cast("binary")), extract_segments)[0]
    )


def _with_matches(
    docs: DataFrame,
    output_col: str,
    benchmark: DataFrame,
    window_words: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Add a struct column of (n_words, spans, item_ids). Each extra block adds a scan that keeps only matching texts."""

    def search_block(items: pa.Table) -> Column:
        windows = docs.sparkSession.sparkContext.broadcast(
            vars(_BenchmarkWindows.of(items, window_words))
        )
        result_type = f"n_words bigint, spans {_SPANS_SCHEMA}, item_ids array<string>"
        return per_text(
            lambda texts: _search_shard(texts, _BenchmarkWindows(**windows.value)),
            result_type,
            shard_bytes,
        )

    first_search, *other_searches = map(search_block, _blocks(benchmark, block_bytes))
    if not other_searches:
        return docs.withColumn(output_col, first_search)

    digest = F.sha2("text", 256).alias("digest")
    results_df = reduce(
        DataFrame.union,
        (docs.select(digest, search.alias("found")) for search in other_searches),
    )
    matches_agg = F.struct(
        *(
            F.flatten(F.collect_set(f"found.{field}")).alias(field)
            for field in ("spans", "item_ids")
        )
    )
    extra_matches_df = (
        results_df.where("size(found.spans) > 0")
        .groupBy("digest")
        .agg(matches_agg.alias("more"))
    )
    packed_df = docs.select(
        F.struct("*").alias("row"), digest, first_search.alias("found")
    )
    merge_expr = f"struct(found.n_words, {_MERGE_SPANS_EXPR} AS spans, concat(found.item_ids, more.item_ids) AS item_ids)"
    joined_df = skew_safe_join(
        packed_df, broadcast_if_small(extra_matches_df), "digest"
    )
    return joined_df.select(
        "row.*", F.expr(f"if(more IS NULL, found, {merge_expr})").alias(output_col)
    )


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the benchmark items in one or more blocks, each no larger than ``block_bytes`` plus one item."""
    items_df = benchmark.selectExpr(
        "coalesce(string(item_id), '') AS item_id", "text"
    ).where("text <> ''")
    item_bytes = F.expr("bigint(octet_length(item_id) + octet_length(text))")
    total_bytes = items_df.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items_df.toArrow()
        return
    bucketed_df = items_df.withColumn(
        "slice_no",
        F.pmod(F.xxhash64("item_id", "text"), F.lit(total_bytes // block_bytes)),
    )
    offsets_df = with_running_aggregates(
        bucketed_df,
        [],
        "slice_no",
        F.struct("item_id", "text"),
        {"end": (F.sum, item_bytes)},
    )
    for start in range(0, total_bytes, block_bytes):
        yield offsets_df.where(
            F.col("end").between(start + 1, start + block_bytes)
        ).select("item_id", "text").toArrow()


@dataclass(frozen=True)
class _BenchmarkWindows:
    """A tokenized benchmark block: its word IDs and each window's end offset, length and item index."""

    vocabulary: pa.Array
    word_nos: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    item_nos: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> _BenchmarkWindows:
        words = TokenizedShard.of(items["text"].combine_chunks(), _WORD_BYTES)
        lengths = np.minimum(words.counts, window_words)
        item_indices, offsets = expand_runs(
            np.where(lengths > 0, words.counts - lengths + 1, 0)
        )
        ends = words.bounds[item_indices] + offsets + lengths[item_indices]
        columns = (
            column.astype(np.int32)
            for column in (ends, lengths[item_indices], item_indices)
        )
        return cls(*words.numbered(), *columns, items["item_id"].combine_chunks())


def _search_shard(texts: pa.Array, windows: _BenchmarkWindows) -> pa.Array:
    words = TokenizedShard.of(texts, _WORD_BYTES)
    vocabulary, word_ids = words.numbered()
    index = FmIndex(np.insert(word_ids + _FIRST_WORD, words.bounds[1:], _TEXT_END))
    text_ends = words.bounds[1:] + np.arange(len(texts))

    # Skip windows with words outside the shard's vocabulary: they cannot be encoded and cannot match.
    encoded = (
        pc.index_in(windows.vocabulary, vocabulary)
        .fill_null(-1)
        .to_numpy()[windows.word_nos]
    )
    oov_cumsum = np.append(0, np.cumsum(encoded < 0))
    candidates = np.flatnonzero(
        oov_cumsum[windows.ends] == oov_cumsum[windows.ends - windows.lengths]
    )
    first_rows, end_rows = index.search(
        encoded + _FIRST_WORD, windows.ends[candidates], windows.lengths[candidates]
    )
    has_match = first_rows < end_rows

    # Identical windows share a row range in the index, so deduplicate them to locate each only once.
    phrases = np.stack([first_rows, end_rows, windows.lengths[candidates]])[
        :, has_match
    ]
    (first_rows, end_rows, lengths), window_to_phrase = np.unique(
        phrases, axis=1, return_inverse=True
    )
    phrase_indices, row_offsets = expand_runs(end_rows - first_rows)
    positions = index.locate(first_rows[phrase_indices] + row_offsets)

    text_phrases = pd.DataFrame(
        {"phrase": phrase_indices, "text": np.searchsorted(text_ends, positions)}
    )
    item_phrases = pd.DataFrame(
        {
            "phrase": window_to_phrase.ravel(),
            "item": windows.item_nos[candidates[has_match]],
        }
    )
    matched_pairs = text_phrases.drop_duplicates().merge(
        item_phrases.drop_duplicates()
    )[["text", "item"]]
    matched_pairs = matched_pairs.drop_duplicates().sort_values("text")
    item_ids = windows.item_ids.take(matched_pairs["item"].to_numpy())
    return make_struct_array(
        n_words=words.counts,
        spans=_merge_occurrences(
            words, text_ends, positions, positions + lengths[phrase_indices]
        ),
        item_ids=group_by_text(item_ids, matched_pairs["text"].to_numpy(), len(texts)),
    )


def _merge_occurrences(
    words: TokenizedShard, text_ends: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Merge occurrences, given as symbol ranges in the shard, into maximal spans of matched words per text."""
    n_symbols = text_ends[-1] + 1
    covered = (
        np.cumsum(
            np.bincount(starts, minlength=n_symbols)
            - np.bincount(ends, minlength=n_symbols)
        )
        > 0
    )
    boundaries = np.flatnonzero(np.diff(covered, prepend=False))
    text_indices = np.searchsorted(text_ends, boundaries[0::2])
    first_words = boundaries[0::2] - text_indices
    end_words = boundaries[1::2] - text_indices
    word_offsets = np.stack([first_words, end_words]) - words.bounds[text_indices]
    byte_offsets = np.stack([words.starts[first_words], words.ends[end_words - 1]])
    boundaries = zip(
        word_offsets,
        words.code_points(byte_offsets, text_indices),
        byte_offsets - words.text_starts[text_indices],
        strict=True,
    )
    start, end = (
        make_struct_array(word=word, character=character, byte=byte)
        for word, character, byte in boundaries
    )
    return group_by_text(
        make_struct_array(start=start, end=end), text_indices, len(text_ends)
    )
