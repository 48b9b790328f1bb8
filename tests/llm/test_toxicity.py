"""All insults and threats in these tests are synthetic."""

from __future__ import annotations

import os
import random
import zlib

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_parquet_rows,
    with_extra_columns,
)
from tests.support import assert_same_rows
from yescast.llm import queries, transducers
from yescast.llm.toxicity import (
    COMMON_INSULTS,
    DensityCurve,
    learn_density,
    learn_insults,
    score_toxicity,
)
from yescast.runtime import create_local_df

SYMBOL_TO_WORD = ["plain", "idiot", "hurt", "you", "will", "not", "said"]
CASCADE = [
    getattr(transducers, name)
    for name in ("TARGETING", "INSULTS", "THREATS", "NEGATION", "REPORTED_SPEECH")
]


def scored(spark, texts, lexicon=COMMON_INSULTS):
    return sorted(score_toxicity(documents(spark, texts), lexicon).collect())


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


def one_after_another(symbols: list[int]) -> float:
    symbols, weights = list(symbols), [1.0] * len(symbols)
    for transducer in CASCADE:
        state = 0
        for pos, symbol in enumerate(symbols):
            state, symbols[pos], weight = transducer.arc(state, symbol)
            weights[pos] *= weight
    return sum(
        weight
        for symbol, weight in zip(symbols, weights, strict=True)
        if symbol == transducers.HIT
    )


def test_composed_grammar_matches_sequential_transducers(spark):
    rng = random.Random(0)
    weights = [9, 2, 2, 3, 1, 1, 0.3]
    encoded_docs = [
        [rng.choices(range(7), weights, k=rng.randint(0, 25)) for _ in range(3)]
        for _ in range(500)
    ]
    texts = [
        ". ".join(
            " ".join(SYMBOL_TO_WORD[symbol] for symbol in clause) for clause in doc
        )
        for doc in encoded_docs
    ]
    for row, doc in zip(
        scored(spark, texts, {"idiot": 1.0}), encoded_docs, strict=True
    ):
        assert [clause.weight for clause in row.clauses] == pytest.approx(
            [*filter(None, map(one_after_another, doc))]
        )


def test_scoring_uses_clause_context(spark):
    toxic = [
        "You are an idiot",
        "I’ll hurt you",
        "Not today. You stupid fool",
        "He said so; you're a “moron”",
    ]
    clean = [
        "What a stupid mistake",
        "You are not an idiot",
        "I will never hurt you",
        "I won’t hurt you",
        "I will kill the process",
        "The witness said 'you are an idiot'",
        "Thank you. Stupid weather",
    ]
    assert [
        row.text
        for row in scored(spark, toxic + clean)
        if row.score >= queries.TOXICITY_THRESHOLD
    ] == toxic


def test_edge_case_scores_and_long_text_clause_offsets(spark):
    long_text = (
        f"😀 {generate_prose(100_000, 1)} You are a fool! {'la ' * 100_000}you idiot"
    )
    *edge_case_rows, row = scored(spark, [*EDGE_CASE_TEXTS, long_text])
    assert [(row.score, row.clauses) for row in edge_case_rows] == [
        (pytest.approx(0.01), [])
    ] * len(EDGE_CASE_TEXTS)
    assert long_text[
        row.clauses[0].start : row.clauses[0].end
    ] == "You are a fool" and row.clauses[1].end == len(long_text)


def test_learns_insults_and_stems_but_not_cooccurring_words(spark):
    toxic = [
        f"{generate_prose(20, i)} {'zork' if i % 2 else f'grumk{i}'}" for i in range(40)
    ] + ["bystander zork"] * 15
    texts = toxic + [generate_prose(20, i) for i in range(100, 400)]
    lexicon = learn_insults(
        documents(spark, texts), labels(spark, [(i, int(i < 55)) for i in range(355)])
    )
    rows = scored(
        spark, ["a Zork", "the grumkest", "a bystander", "not a zork"], lexicon
    )
    assert [row.score >= queries.TOXICITY_THRESHOLD for row in rows] == [
        True,
        True,
        False,
        False,
    ]


def learn_insults_from_texts(spark, toxic, clean, **options):
    labels_df = labels(
        spark, [(i, int(i < len(toxic))) for i in range(len(toxic) + len(clean))]
    )
    return learn_insults(documents(spark, toxic + clean), labels_df, **options)


def test_duplicate_long_toxic_texts_do_not_displace_rare_insults(spark):
    long_texts = [" ".join(f"{i}x{pos}" for pos in range(7000)) for i in range(3)]
    toxic = [f"{generate_prose(20, i)} zork" for i in range(6)]
    clean = [generate_prose(20, i) for i in range(100, 400)]
    lexicon = learn_insults_from_texts(spark, toxic + long_texts * 10, clean)
    assert "zork" in lexicon
    assert lexicon == learn_insults_from_texts(spark, toxic + long_texts, clean * 2)


def test_max_entries_ignores_weak_candidates_and_raises_when_exceeded(spark):
    toxic = [f"{generate_prose(20, i)} zork blarg w{i // 2}" for i in range(10)]
    clean = [generate_prose(20, i) for i in range(100, 400)]
    assert learn_insults_from_texts(
        spark, toxic, clean, max_entries=2
    ).keys() - COMMON_INSULTS.keys() == {"zork", "blarg"}
    with pytest.raises(ValueError, match="candidate insults"):
        learn_insults_from_texts(spark, toxic, clean, max_entries=1)


def test_ambiguous_stems_are_scored_by_density(spark):
    def generate_text_with_stems(n_words: int, n_stems: int, seed: int) -> str:
        return generate_prose(n_words, seed) + "".join(
            f" grum{seed}x{i}." for i in range(n_stems)
        )

    texts = [
        generate_text_with_stems(50 * (2 + i % 4), 2 + i % 4, i) for i in range(40)
    ]
    texts += [generate_text_with_stems(600 + 20 * i, 1, i) for i in range(40, 60)] + [
        generate_prose(100, i) for i in range(60, 400)
    ]
    docs_df = documents(spark, texts)
    labels_df = labels(spark, [(i, int(i < 40)) for i in range(400)])
    lexicon = learn_insults(docs_df, labels_df)
    test_texts = [
        generate_text_with_stems(80, 2, 501),
        generate_text_with_stems(30_000, 12, 502),
        f"{generate_prose(30_000, 503)} You idiot",
        *EDGE_CASE_TEXTS,
    ]
    rows = sorted(
        score_toxicity(
            documents(spark, test_texts),
            lexicon,
            learn_density(docs_df, labels_df, lexicon),
        ).collect()
    )
    assert [row.doc_id for row in rows if row.score >= queries.TOXICITY_THRESHOLD] == [
        0,
        2,
    ]
    assert (
        learn_density(documents(spark, EDGE_CASE_TEXTS), labels_df, lexicon)
        == DensityCurve()
    )
    assert (
        learn_density(documents(spark, []), labels(spark, []), lexicon)
        == DensityCurve()
    )


def test_handles_duplicates_nulls_column_name_collisions_and_empty_tables(spark):
    rows = [
        (1, "zork"),
        (1, "zork"),
        (2, "zork blarg"),
        (3, "blarg"),
        (4, None),
        (5, ""),
        (None, "zork"),
    ]
    docs_df = with_extra_columns(
        create_local_df(spark, rows, "doc_id bigint, text string"), "score", "toxic"
    )
    labels_df = labels(
        spark,
        [
            (1, 1),
            (1, 0),
            (2, 1),
            (3, 1),
            (4, None),
            (None, 1),
            *((i, 0) for i in range(5, 999)),
        ],
    )
    scored_df = score_toxicity(docs_df, learn_insults(docs_df, labels_df)).selectExpr(
        "text", "score > 0.3", "toxic"
    )
    assert_same_rows(scored_df, [(text, bool(text), "toxic") for _, text in rows])
    assert learn_insults(docs_df, labels(spark, [])) == COMMON_INSULTS
    assert scored(spark, [], learn_insults(documents(spark, []), labels_df)) == []


def test_report_f1_score_on_held_out_labels(spark):
    # The smaller datasets have too few held-out toxic documents for a meaningful evaluation.
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    true_labels = dict(read_parquet_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    pairs = [
        (row.predicted, true_labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert 2 * pairs.count((1, 1)) >= 0.9 * sum(map(sum, pairs))
