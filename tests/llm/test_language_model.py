from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import ascii_lower, split_words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_parquet_rows,
    with_extra_columns,
)
from tests.support import assert_same_rows, get_executed_plan
from yescast.llm import language_model, queries
from yescast.llm.language_model import fit_and_score, score_with_model
from yescast.llm.ngram_trie import STEPS_PER_DECADE
from yescast.llm.trigrams import (
    CorpusSummary,
    build_shard,
    prior_weight,
    extract_trigrams,
)
from yescast.runtime import create_local_df
from yescast.sources.files import SharedPath

END = None
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS[::-1],
    "la " * 3000,
    generate_prose(20_000, 0),
]
TEXTS += [
    " ".join(random.Random(seed).choices("aaaabBcdefg", k=seed % 12))
    for seed in range(400)
]
EVEN_ID_FILTER = "doc_id % 2 = 0"


class ReferenceTrigramModel:
    """Dictionary-based reference implementation of the trigram model, without quantisation."""

    def __init__(self, texts):
        self.counts, self.contexts = Counter(), Counter()
        for u, v, w in (trigram for text in texts for trigram in self.grams(text)):
            self.counts.update([(w,), (v, w), (u, v, w)])
            self.contexts.update([(), (v,), (u, v)])
        self.n_tokens, self.words = self.contexts[()], [
            ngram[0] for ngram in self.counts if len(ngram) == 1
        ]

    @staticmethod
    def grams(text):
        tokens = [END, END, *split_words(ascii_lower(text)), END]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def base(self, w) -> float:
        return (self.counts[w,] + 0.5) / (self.n_tokens + 0.5 * (len(self.words) + 1))

    def chance(self, u, v, w) -> float:
        b = prior_weight(self.counts[v,])
        a = prior_weight(self.counts[u,] * self.counts[v,] / self.n_tokens)
        bigram_prob = (self.counts[v, w] + b * self.base(w)) / (self.contexts[v,] + b)
        return (self.counts[u, v, w] + a * bigram_prob) / (self.contexts[u, v] + a)

    def check(self, row, text) -> None:
        trigrams = self.grams(text)
        n_known = sum(self.counts[w,] > 0 for *_, w in trigrams)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(trigrams),
            n_known,
            self.n_tokens,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10(self.base(w)) for *_, w in trigrams), rel=1e-10
        )
        exact_score = sum(math.log10(self.chance(*trigram)) for trigram in trigrams)
        assert row.score == pytest.approx(
            exact_score, abs=len(trigrams) * 0.5 / STEPS_PER_DECADE
        )


def test_probabilities_sum_to_one_in_every_context():
    model = ReferenceTrigramModel(TEXTS[16:])
    for context in [(END, END), (END, "a"), ("a", "b"), ("new", "a"), ("a", "new")]:
        assert sum(
            model.chance(*context, word) for word in [*model.words, "unknown"]
        ) == pytest.approx(1)


def test_scores_match_reference_across_shard_and_block_sizes(spark):
    docs = documents(spark, TEXTS)
    model = ReferenceTrigramModel(TEXTS[::2])
    rows = fit_and_score(docs, F.expr(EVEN_ID_FILTER)).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        model.check(row, TEXTS[row.doc_id])
    assert_same_rows(
        fit_and_score(docs, F.expr(EVEN_ID_FILTER), shard_tokens=300, block_bytes=500),
        rows,
    )
    assert_same_rows(
        fit_and_score(docs, F.expr(EVEN_ID_FILTER), shard_tokens=300), rows
    )


def test_over_1000_shards_give_same_scores_without_extra_shuffle(spark):
    docs = documents(
        spark, [generate_prose(30, seed) + " " * 1000 for seed in range(10)]
    )
    few_shards_df, many_shards_df = (
        fit_and_score(docs, F.expr(EVEN_ID_FILTER), shard_tokens=n) for n in (10_000, 1)
    )
    assert_same_rows(many_shards_df, few_shards_df.collect())
    # Expect one shuffle each for per-document sums, tokens and rare-word counts.
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)", get_executed_plan(many_shards_df)
    ) == ["part", "shard", "shard"]


def test_shards_emit_partial_sums_in_fewer_rows_than_documents(spark, monkeypatch):
    original_totals = language_model._totals
    row_counts = []

    def spy_totals(costs, summary):
        row_counts.append(costs.count())
        return original_totals(costs, summary)

    monkeypatch.setattr(language_model, "_totals", spy_totals)
    # Use ids from both ends of the int64 range so that their deltas overflow.
    texts = {
        (-1) ** i * (2**63 - 1 - 7 * i): generate_prose(30, i) for i in range(2000)
    }
    docs = create_local_df(spark, texts.items(), "doc_id bigint, text string").coalesce(
        2
    )
    monkeypatch.setattr(language_model, "n_cores", lambda spark: 16)
    rows = fit_and_score(docs, F.lit(True)).collect()
    model = ReferenceTrigramModel(texts.values())
    assert sorted(row.doc_id for row in rows) == sorted(texts) and row_counts[0] < len(
        texts
    )
    for row in rows:
        model.check(row, texts[row.doc_id])


def test_frequent_word_limit_does_not_change_scores(spark):
    docs = documents(spark, TEXTS)
    uncapped_df, capped_df = (
        fit_and_score(docs, F.expr(EVEN_ID_FILTER), max_frequent_words=n)
        for n in (10**6, 3)
    )
    assert_same_rows(capped_df, uncapped_df.collect())


def test_scores_match_reference_without_frequent_word_table(spark):
    texts = [*TEXTS, *(generate_prose(40, seed % 30) for seed in range(100))]
    rows = fit_and_score(
        documents(spark, texts),
        F.expr(EVEN_ID_FILTER),
        shard_tokens=1000,
        max_frequent_words=0,
    ).collect()
    model = ReferenceTrigramModel(texts[::2])
    assert len(rows) == len(texts)
    for row in rows:
        model.check(row, texts[row.doc_id])


def test_rare_word_counts_are_sent_once_per_shard(spark, monkeypatch):
    def build_from_distinct_words(trigrams, summary, words, counts):
        if len(set(words.tolist())) < len(words):
            raise ValueError("A count was sent twice")
        return build_shard(trigrams, summary, words, counts)

    docs = documents(spark, [generate_prose(40, seed % 30) for seed in range(100)])
    expected = fit_and_score(docs, F.expr(EVEN_ID_FILTER)).collect()
    monkeypatch.setattr(
        "yescast.llm.language_model.build_shard", build_from_distinct_words
    )
    assert_same_rows(
        fit_and_score(docs, F.expr(EVEN_ID_FILTER), max_frequent_words=0), expected
    )


@pytest.mark.parametrize("is_mounted", [True, False])
def test_saved_model_scores_unseen_texts(spark, tmp_path, monkeypatch, is_mounted):
    if not is_mounted:
        monkeypatch.setattr(SharedPath, "mounted", lambda path: None)
    docs = documents(spark, TEXTS)
    model_uri = (tmp_path / "model").as_uri()
    fit_and_score(docs.filter(EVEN_ID_FILTER), F.lit(True), model_folder=model_uri)
    assert_same_rows(
        score_with_model(docs, model_uri),
        fit_and_score(docs, F.expr(EVEN_ID_FILTER)).collect(),
    )
    with pytest.raises(FileExistsError):
        fit_and_score(docs, F.lit(True), model_folder=model_uri)


def test_frequent_phrase_does_not_cause_shard_skew(spark, tmp_path):
    texts = [f"{generate_prose(30, seed)} {'la ' * 30}" for seed in range(2000)]
    fit_and_score(
        documents(spark, texts),
        F.lit(True),
        model_folder=str(tmp_path / "model"),
        shard_tokens=5000,
    )
    trigrams, doc_ids = extract_trigrams(pa.array(texts))
    shard_sizes = np.bincount(
        CorpusSummary(**np.load(tmp_path / "model" / "overview.npz")).route(
            trigrams, doc_ids
        )
    )
    assert len(shard_sizes) > 15 and shard_sizes.max() < 1.5 * shard_sizes.mean()


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [(-(2**63), "a b"), (-(2**63), "a b"), (None, "c"), (2**63 - 1, "a c")]
    docs = with_extra_columns(
        create_local_df(spark, rows, "doc_id bigint, text string"), "training", "score"
    )
    scores_df = fit_and_score(docs, F.expr("if(doc_id < 0, true, NULL)"))
    assert_same_rows(
        scores_df.drop("base_score", "score"),
        [(-(2**63), 3, 3, 3), (2**63 - 1, 3, 2, 3)],
    )


def test_handles_empty_input_and_empty_training_set(spark):
    assert fit_and_score(documents(spark, []), F.lit(True)).collect() == []
    assert_same_rows(
        fit_and_score(documents(spark, ["a b"]), F.lit(False)), [(0, 3, 0, 0, 0.0, 0.0)]
    )


def test_report_matches_reference_and_beats_unigram_baseline_on_held_out_texts(
    spark, small_dir
):
    texts = dict(read_parquet_rows(small_dir, "documents", "doc_id", "text"))
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    model = ReferenceTrigramModel(
        text for doc_id, text in texts.items() if doc_id not in held_out
    )
    rows = queries.language_model_scores(spark, small_dir).collect()
    for row in rows:
        model.check(row, texts[row.doc_id])
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in rows if row.held_out} == held_out
    )
    assert np.median([row.score - row.base_score for row in rows if row.held_out]) > 0
