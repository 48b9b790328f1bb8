"""Score toxicity per clause with a weighted finite-state grammar (see ``transducers``).

A lexicon maps words to grammar symbols. Function words are predefined, while insults are learned from labelled
documents in any language. Weights are hazards: a text with total clause weight ``x`` is toxic with probability
``1 - exp(-x)``, ignoring a small background rate.

A stem that also matches harmless words is ambiguous, since any long text may contain it by chance. Its hits are
therefore weighted by their density. All other hits keep their full weight regardless of text length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yescast.llm.corpus import with_derived_columns
from yescast.llm.shards import (
    TokenizedShard,
    byte_class,
    group_by_text,
    batch_indices_by_step,
    is_run_start,
    per_text,
    iter_row_shards,
    make_struct_array,
    expand_runs,
)
from yescast.llm.transducers import (
    GRAMMAR,
    INSULT,
    INTENT,
    MAX_GAP,
    NEGATOR,
    OTHER,
    REPORTING,
    TARGET,
    VIOLENCE,
)
from yescast.runtime import collect_bounded, reliable_checkpoint

MAX_LABELLED = 200_000
MAX_ENTRIES = 20_000

# The grammar's closed word classes in English, plus their most common German, Spanish and French equivalents.
WORD_CLASSES = {
    TARGET: "you your you're yourself he she they him her them dich dir eres vous toi",
    INTENT: "will i'll we'll gonna going should werde voy vais",
    VIOLENCE: "kill hurt murder stab shoot strangle töte tue",
    NEGATOR: "not never no isn't aren't don't won't wouldn't nicht kein keine nunca pas jamais",
    REPORTING: "said says wrote called calls quoted reported claimed shouted sagte nannte dijo",
}

# Default lexicon, usable without labels. Each word scores as mild on its own and as toxic when aimed at someone.
COMMON_INSULTS = dict.fromkeys(
    "idiot moron imbecile stupid dumb fool jerk loser bastard scumbag".split(), 0.2
)

# The score of a text with no grammar matches.
BACKGROUND_RATE = 0.01

# An entry ending in + is a stem of one of these lengths, and matches any longer word with that prefix.
STEM_LENGTHS = (4, 5, 6, 7, 8)

# Stems with a weight below this threshold are treated as ambiguous.
CONFIDENT_WEIGHT = 1.0

# An insult's association with toxic texts needs a likelihood ratio of about 10,000 over chance, and it must rank
# among the strongest signals in at least two toxic texts.
MIN_EVIDENCE = 9.0
SIGNALS_PER_TEXT = 3

_WORD_BYTES = byte_class(rb"[A-Za-z0-9'\x80-\xff]")
_CLAUSE_ENDS = byte_class(rb"[.!?;\n]")
_COUNTING_SHARD_BYTES = 4 * 2**20
_CLAUSES_SCHEMA = "array<struct<start bigint, end bigint, weight double>>"
_CURVE_PENALTY, _CURVE_STEPS = 0.05, 2000


class DensityCurve(NamedTuple):
    """A logistic model of toxicity on the log of a text's ambiguous hit weight and the log of its length."""

    intercept: float = 0.0
    per_weight: float = 1.0
    per_length: float = 0.0

    def hazard(self, weights: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        return np.logaddexp(
            0,
            self.intercept
            + self.per_weight * np.log(weights)
            + self.per_length * _scaled_log_length(n_words),
        )


class _Hits(NamedTuple):
    """A shard's words and clause start indices, plus each hit's clause, text, weight and ambiguity flag."""

    words: TokenizedShard
    bounds: np.ndarray
    clause_nos: np.ndarray
    text_nos: np.ndarray
    weights: np.ndarray
    doubtful: np.ndarray

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.text_nos[mask], self.weights[mask], len(self.words.counts)
        ).astype(float)


def score_toxicity(
    docs: DataFrame,
    insults: Mapping[str, float] = COMMON_INSULTS,
    density: DensityCurve = DensityCurve(),
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the matched ``clauses`` (start, end, weight) for each ``text``.

    Clauses end at . ! ? ; and newlines; their offsets are in characters. The score depends only on the text.
    Null and empty texts get no clauses and the background score, and long texts are not truncated. Duplicate rows
    are scored individually. Existing ``score`` and ``clauses`` columns are overwritten, and all others pass through.
    """
    match = _build_matcher(insults)

    def build_output_columns(clauses: Column) -> dict[str, Column]:
        total = F.aggregate(
            clauses["weight"], F.lit(0.0), lambda acc, weight: acc + weight
        )
        return {"score": 1 - (1 - BACKGROUND_RATE) * F.exp(-total), "clauses": clauses}

    clauses = per_text(
        lambda texts: _score_matched_clauses(match(texts), density), _CLAUSES_SCHEMA
    )
    return with_derived_columns(docs, clauses, build_output_columns)


def _build_matcher(insults: Mapping[str, float]) -> Callable[[pa.Array], _Hits]:
    lexicon = {
        entry: (INSULT, weight, entry.endswith("+") and weight < CONFIDENT_WEIGHT)
        for entry, weight in insults.items()
    }
    lexicon |= {
        word: (symbol, 1.0, False)
        for symbol, words in WORD_CLASSES.items()
        for word in words.split()
    }
    entries = pa.array(lexicon.keys(), pa.large_string())
    lookup_tables = list(
        map(np.array, zip(*lexicon.values(), (OTHER, 0.0, False), strict=True))
    )

    def match(texts: pa.Array) -> _Hits:
        words = _tokenize(texts)
        vocabulary, word_ids = words.numbered()
        longest_match = reduce(
            lambda acc, ids: np.where(ids >= 0, ids, acc),
            _lookup_entry_indices(vocabulary, entries),
        )
        return _run_grammar(
            words, *(table[longest_match][word_ids] for table in lookup_tables)
        )

    return match


def _run_grammar(
    words: TokenizedShard,
    symbols: np.ndarray,
    weights: np.ndarray,
    is_ambiguous: np.ndarray,
) -> _Hits:
    """Run the grammar on clauses containing an insult or a violent verb, since no others can match."""
    clause_ends = np.flatnonzero(
        np.frombuffer(words.data.translate(_CLAUSE_ENDS), bool)
    )
    bounds = np.append(0, np.searchsorted(words.starts, clause_ends))
    clause_ids = np.repeat(np.arange(len(clause_ends)), np.diff(bounds))
    is_candidate = (
        np.bincount(
            clause_ids[(symbols == INSULT) | (symbols == VIOLENCE)],
            minlength=len(clause_ends),
        )
        > 0
    )

    positions = np.arange(len(symbols))
    gaps = positions - np.maximum.accumulate(positions * (symbols != OTHER))
    idx = np.flatnonzero(is_candidate[clause_ids] & (gaps <= MAX_GAP))
    scores = (
        GRAMMAR.hit_weights(
            symbols[idx], batch_indices_by_step(np.arange(len(idx)) + clause_ids[idx])
        )
        * weights[idx]
    )
    hit_idx = idx[scores > 0]
    text_ids = np.searchsorted(words.bounds, hit_idx, "right") - 1
    return _Hits(
        words,
        bounds,
        clause_ids[hit_idx],
        text_ids,
        scores[scores > 0],
        is_ambiguous[hit_idx],
    )


def _score_matched_clauses(hits: _Hits, density: DensityCurve) -> pa.Array:
    """Return each text's matched clauses, with its ambiguous hits rescaled to sum to the density curve's hazard."""
    words = hits.words
    weights = hits.weights.copy()
    ambiguous_text_ids = hits.text_nos[hits.doubtful]
    ambiguous_totals = hits.per_text(hits.doubtful)[ambiguous_text_ids]
    weights[hits.doubtful] *= (
        density.hazard(ambiguous_totals, words.counts[ambiguous_text_ids])
        / ambiguous_totals
    )

    totals = np.bincount(hits.clause_nos, weights).astype(float)
    matched = np.flatnonzero(totals)
    first_word = hits.bounds[matched]
    last_word = hits.bounds[matched + 1] - 1
    text_ids = np.searchsorted(words.bounds, first_word, "right") - 1
    start, end = words.code_points(
        np.stack([words.starts[first_word], words.ends[last_word]]), text_ids
    )
    return group_by_text(
        make_struct_array(start=start, end=end, weight=totals[matched]),
        text_ids,
        len(words.counts),
    )


def _scaled_log_length(n_words: np.ndarray) -> np.ndarray:
    """Return log length, scaled to 0 for a page of text and smoothed so very short texts count as a paragraph."""
    return np.log((n_words + 50) / 300)


def learn_density(
    docs: DataFrame,
    labels: DataFrame,
    insults: Mapping[str, float],
    *,
    max_labelled: int = MAX_LABELLED,
) -> DensityCurve:
    """Fit the density curve on texts with only ambiguous hits, using the same sample as ``learn_insults``.

    Spark aggregates the texts into coarse weight and length bins. If no texts qualify, the default curve is
    returned, which ignores length.
    """
    match = _build_matcher(insults)

    def extract_features(texts: pa.Array) -> pa.Array:
        hits = match(texts)
        ambiguous = hits.per_text(hits.doubtful)
        confident = hits.per_text(~hits.doubtful)
        return make_struct_array(
            doubtful=ambiguous,
            sure=confident,
            length=_scaled_log_length(hits.words.counts),
        )

    features_col = per_text(
        extract_features, "doubtful double, sure double, length double"
    ).alias("hits")
    features_df = _join_labels(docs, _sample_labels(labels, max_labelled)).select(
        "toxic", features_col
    )
    ambiguous_df = features_df.filter("hits.doubtful > 0 AND hits.sure = 0")
    bins = ambiguous_df.groupBy(
        F.round(F.log("hits.doubtful"), 1), F.round("hits.length", 1)
    )
    bin_counts = sorted(bins.agg(F.count("*"), F.sum("toxic")).collect())
    log_weights, lengths, n_texts, n_toxic = (
        np.array(bin_counts, float).reshape(-1, 4).T
    )

    # Updates using a fixed Hessian bound (Boehning and Lindsay, 1988) never overshoot, even on separable data.
    features = np.stack([np.ones_like(lengths), log_weights, lengths])
    prior = np.array(DensityCurve())
    inv_bound = np.linalg.inv(
        features * n_texts @ features.T / 4 + _CURVE_PENALTY * np.eye(3)
    )
    coefs = prior
    for _ in range(_CURVE_STEPS):
        expected = n_texts * (1 + np.tanh(coefs @ features / 2)) / 2
        coefs = coefs + inv_bound @ (
            features @ (n_toxic - expected) - _CURVE_PENALTY * (coefs - prior)
        )
    return DensityCurve(*coefs.tolist())


def _sample_labels(labels: DataFrame, max_labelled: int) -> DataFrame:
    valid_df = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, valid_df.count())))
    return reliable_checkpoint(
        valid_df.filter(bucket < 2 * max_labelled)
        .orderBy(bucket, "doc_id")
        .limit(max_labelled)
    )


def _join_labels(docs: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.make_valid_utf8("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )


def learn_insults(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labelled: int = MAX_LABELLED,
    max_entries: int = MAX_ENTRIES,
) -> dict[str, float]:
    """Learn a weighted insult lexicon from documents (doc_id, text) and their 0/1 labels (doc_id, toxic).

    At most ``max_labelled`` labels are sampled by hash, so they can be broadcast and only their texts are shuffled.
    Texts are deduplicated per label. All words and stems with enough evidence are candidates; exceeding
    ``max_entries`` raises an error instead of truncating. Null ids and labels are ignored, an id with conflicting
    labels counts as toxic, and only ``COMMON_INSULTS`` is returned if either class has no labels.
    """
    sampled_labels = _sample_labels(labels, max_labelled)
    n_clean, n_toxic = sampled_labels.selectExpr(
        "count_if(toxic = 0)", "count_if(toxic = 1)"
    ).first()
    if not n_clean or not n_toxic:
        return dict(COMMON_INSULTS)
    labelled_df = _join_labels(docs, sampled_labels)
    deduped_df = labelled_df.select("text", "toxic").distinct()
    n_duplicates = _count_duplicates_by_label(labelled_df)
    base_rate = (n_toxic - n_duplicates.get(1, 0)) / (
        n_toxic + n_clean - sum(n_duplicates.values())
    )

    candidates = collect_bounded(
        _find_toxic_entries(deduped_df, base_rate),
        max_entries,
        "candidate insults (max_entries)",
    )
    entries = pa.array([row.entry for row in candidates], pa.large_string())

    def match_candidates(texts: pa.Array) -> pa.Array:
        vocabulary, text_ids, word_ids = _distinct_words(texts)
        entry_ids = np.column_stack(_lookup_entry_indices(vocabulary, entries))[
            word_ids
        ]
        return group_by_text(
            pa.array(entry_ids[entry_ids >= 0]),
            text_ids[np.nonzero(entry_ids >= 0)[0]],
            len(texts),
        )

    matches = (
        deduped_df.filter("toxic = 1")
        .select(F.sort_array(per_text(match_candidates, "array<int>")))
        .toArrow()[0]
    )
    weights = _fit_insult_weights(
        matches.combine_chunks(),
        np.array([row.n_clean for row in candidates]),
        base_rate,
    )
    lexicon = {
        row.entry: weight
        for row, weight in zip(candidates, weights.tolist(), strict=True)
        if weight
    }
    counts = {
        row.entry: (row.n_toxic, row.n_clean)
        for row in candidates
        if row.entry in lexicon
    }
    return COMMON_INSULTS | {
        entry: lexicon[entry] for entry in _prune_nested_entries(counts)
    }


def _count_duplicates_by_label(labelled_df: DataFrame) -> dict[int, int]:
    """Count duplicate documents per label, excluding the first occurrence of each text."""
    digests_df = labelled_df.groupBy("toxic", "doc_id").agg(
        F.max(F.xxhash64("text")).alias("digest")
    )
    return dict(
        digests_df.groupBy("toxic")
        .agg(F.count("*") - F.count_distinct("digest"))
        .collect()
    )


def _prune_nested_entries(counts: Mapping[str, tuple[int, int]]) -> list[str]:
    """Prune entries covered by a shorter stem, based on their counts in toxic and clean texts.

    Some of a stem's many words have a higher toxic rate than the stem by chance, so a nested entry is retained only
    with strong evidence. Its counts are then subtracted from the stem, which is evaluated on the remainder.
    """
    residual_counts = {}
    for entry in sorted(counts, key=lambda entry: (len(entry.rstrip("+")), entry)):
        stems = (
            f"{entry[:n]}+"
            for n in reversed(STEM_LENGTHS)
            if n < len(entry.rstrip("+"))
        )
        if stem := next((stem for stem in stems if stem in residual_counts), None):
            if (
                _evidence(*counts[entry], counts[stem][0] / (sum(counts[stem]) + 1))
                < MIN_EVIDENCE
            ):
                continue
            residual_counts[stem] -= counts[entry]
        residual_counts[entry] = np.array(counts[entry])
    return [
        entry
        for entry, (n_toxic, n_clean) in residual_counts.items()
        if n_toxic > n_clean
    ]


def _evidence(
    n_toxic: np.ndarray | Column | int,
    n_clean: np.ndarray | Column | int,
    base_rate: float,
    log: Callable = np.log,
) -> np.ndarray | Column:
    """Return the log-likelihood ratio of the counts under their own smoothed toxic rate versus ``base_rate``."""
    toxic_rate = (n_toxic + base_rate) / (n_toxic + n_clean + 1)
    return n_toxic * log(toxic_rate / base_rate) + n_clean * log(
        (1 - toxic_rate) / (1 - base_rate)
    )


def _find_toxic_entries(labelled_df: DataFrame, base_rate: float) -> DataFrame:
    """Find words and stems significantly associated with toxic texts, strongest first. Stems must match 3+ words."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_row_shards(batches, _COUNTING_SHARD_BYTES):
            vocabulary, text_ids, word_ids = _distinct_words(shard["text"])
            is_toxic = shard["toxic"].to_numpy()[text_ids] == 1
            counts = (
                np.bincount(word_ids[mask], minlength=len(vocabulary))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                [vocabulary.cast(pa.string()), *counts],
                names=["entry", "n_toxic", "n_clean"],
            )

    sums = [F.sum(name).alias(name) for name in ("n_toxic", "n_clean")]
    words_df = (
        labelled_df.mapInArrow(
            count_words, "entry string, n_toxic bigint, n_clean bigint"
        )
        .groupBy("entry")
        .agg(*sums)
    )
    stems = (
        f"if(length(entry) > {length}, left(entry, {length}) || '+', NULL)"
        for length in STEM_LENGTHS
    )
    entries_df = words_df.withColumn(
        "entry", F.expr(f"explode(array(entry, {', '.join(stems)}))")
    ).filter("entry IS NOT NULL")
    counts_df = entries_df.groupBy("entry").agg(
        *sums, F.expr("count_if(n_toxic > 0) AS n_words")
    )
    toxic_df = counts_df.filter(
        f"n_toxic >= 2 AND n_toxic >= {(1 + base_rate) / 2}D * (n_toxic + n_clean)"
    )
    significant_df = toxic_df.filter(
        _evidence(F.col("n_toxic"), F.col("n_clean"), base_rate, F.log) >= MIN_EVIDENCE
    )
    return significant_df.filter("n_words >= 3 OR NOT endswith(entry, '+')").orderBy(
        F.expr("n_clean - n_toxic"), "entry"
    )


def _fit_insult_weights(
    matches_by_text: pa.ListArray, n_clean: np.ndarray, base_rate: float
) -> np.ndarray:
    """Estimate each candidate's hazard from its matches in toxic texts. Rejected candidates get 0.

    Harmless words that only co-occur with insults do not rank among a text's strongest signals. Every word a stem
    matches counts as evidence for it, and its hazard is divided by its average number of matched words per text.
    """
    text_ids = pc.list_parent_indices(matches_by_text).to_numpy()
    matches = matches_by_text.flatten().to_numpy()
    text_ids, entry_ids = np.stack([text_ids, matches])[
        :, is_run_start(text_ids, matches)
    ]
    n_toxic, n_matches = (
        np.bincount(ids, minlength=len(n_clean)) for ids in (entry_ids, matches)
    )
    precision, toxic_rate = (
        (n + base_rate) / (n + n_clean + 1) for n in (n_toxic, n_matches)
    )
    evidence = _evidence(n_matches, n_clean, base_rate)

    _, ranks = expand_runs(np.bincount(text_ids))
    top_ids = entry_ids[np.lexsort((-evidence[entry_ids], text_ids))][
        ranks < SIGNALS_PER_TEXT
    ]
    is_insult = (
        (evidence >= MIN_EVIDENCE)
        & (np.bincount(top_ids, minlength=len(n_clean)) >= 2)
        & (toxic_rate > 0.5)
    )
    return -np.log1p(-precision) * is_insult * n_toxic / n_matches.clip(1)


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a shard's vocabulary and its distinct (text index, word index) pairs, sorted by text."""
    words = _tokenize(texts)
    vocabulary, word_ids = words.numbered()
    pairs = np.sort(words.text_nos() << 32 | word_ids)
    return vocabulary, *np.divmod(pairs[is_run_start(pairs)], 1 << 32)


def _tokenize(texts: pa.Array) -> TokenizedShard:
    """Normalize typographic punctuation and tokenize, keeping apostrophes only inside words."""
    normalized = pc.replace_substring_regex(
        pc.replace_substring(texts, "’", "'"), "[‘“”„«»—–…¡¿\xa0]", " "
    )
    return TokenizedShard.of(
        pc.replace_substring_regex(normalized, r"\B'|'\B", " "), _WORD_BYTES
    )


def _lookup_entry_indices(vocabulary: pa.Array, entries: pa.Array) -> list[np.ndarray]:
    """Return indices into ``entries`` (-1 if missing) for each word's stems, shortest first, then the full word."""
    lengths = pc.utf8_length(vocabulary).to_numpy()
    stems = (
        pc.if_else(lengths > n, pc.utf8_replace_slice(vocabulary, n, 2**31, "+"), None)
        for n in STEM_LENGTHS
    )
    return [
        pc.index_in(keys, entries).fill_null(-1).to_numpy()
        for keys in (*stems, vocabulary)
    ]
