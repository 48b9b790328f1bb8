from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.brute_force import compute_base_metrics
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_parquet_rows,
    with_extra_columns,
)
from tests.support import assert_same_rows, get_executed_plan
from yescast.llm import queries
from yescast.llm.quality import (
    BAD,
    Rule,
    assess_quality,
    expectation_maximisation,
    filter_by_quality,
    measure,
)
from yescast.runtime import create_local_df

BASE = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def generate_low_quality_texts(seed: int) -> list[str]:
    """Return three corrupted variants of generated prose: pipe-delimited, all caps and symbol-heavy."""
    words = generate_prose(80, seed).split()
    return [" | ".join(words), "!! ".join(words).upper(), "### ".join(words)]


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    phrase = generate_prose(9, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices("ab", k=n_words)) for n_words in range(6, 60)),
        "a\n\n \n \na\nA\na\r\na",
        "a " * 8,
        "a " * 9,
        f"{phrase} {generate_prose(42, 2)} {phrase}",
        f"{phrase} {generate_prose(41, 2)}\n{phrase}",
        f"{phrase} {generate_prose(150_000, 3)} {phrase}",
        "again " * 100_000,
    ]
    quality_df = assess_quality(documents(spark, texts), carry=["doc_id"])
    assert_same_rows(
        quality_df.select(*BASE),
        [(i, *compute_base_metrics(text)) for i, text in enumerate(texts)],
    )
    assert quality_df.filter(
        "(base_failed AND kept) OR NOT quality BETWEEN 0 AND 1"
    ).isEmpty()


def test_em_recovers_rule_accuracies_without_labels():
    rng = random.Random(1)
    accuracies = [0.95, 0.85, 0.75, 0.6, 0.9]
    counts = Counter()
    for _ in range(30_000):
        label = 1 if rng.random() < 0.7 else -1
        counts[
            tuple(
                (rng.random() < 0.8) * (label if rng.random() < accuracy else -label)
                for accuracy in accuracies
            )
        ] += 1
    model = expectation_maximisation(
        counts, [Rule(str(i), "true", "true") for i in range(5)], prior_share=0
    )
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.7, abs=0.015)


def test_rejects_low_quality_texts_but_tolerates_one_bad_vote(spark):
    repeated_line_text = f"\n{generate_prose(10, 99)}\n".join(
        generate_prose(30, seed) for seed in range(6)
    )
    texts = [
        repeated_line_text,
        *(generate_prose(80, seed) for seed in range(60)),
        *(text for n in range(4) for text in generate_low_quality_texts(n)),
    ]
    rows = sorted(assess_quality(documents(spark, texts)).collect())
    assert [row.kept for row in rows] == [True] * 61 + [False] * 12
    assert rows[0].votes.count(BAD) == 1


def test_keeps_all_documents_in_clean_corpus(spark):
    assert (
        filter_by_quality(
            documents(spark, [generate_prose(20 + seed, seed) for seed in range(300)])
        ).count()
        == 300
    )


def test_handles_duplicates_null_ids_and_column_name_collisions(spark):
    rows = [
        (None, generate_prose(50, 1)),
        (1, generate_prose(50, 2)),
        (1, generate_prose(50, 2)),
        (2, None),
    ]
    docs_df = with_extra_columns(
        create_local_df(spark, rows, "doc_id bigint, text string"),
        "kept",
        "n_words",
        "others",
    )
    assert_same_rows(
        filter_by_quality(docs_df), docs_df.filter("text IS NOT NULL").collect()
    )
    quality_df = assess_quality(docs_df).select("n_words", "kept", "words")
    assert_same_rows(quality_df, [(50, True, "words")] * 3 + [(0, False, "words")])


def test_handles_empty_and_text_only_tables(spark):
    assert assess_quality(documents(spark, [])).collect() == []
    assert_same_rows(
        filter_by_quality(documents(spark, [generate_prose(50, 1), ""]).select("text")),
        [(generate_prose(50, 1),)],
    )


def test_measure_avoids_python_udfs_and_tokenizes_once(spark):
    plan = get_executed_plan(measure(documents(spark, ["a"])))
    assert "Python" not in plan and plan.count("array_remove(split(") == 1


def test_report_matches_brute_force_and_held_out_labels(spark, small_dir):
    rows = queries.quality_verdicts(spark, small_dir).collect()
    docs = read_parquet_rows(small_dir, "documents", "doc_id", "text")
    assert_same_rows(
        [row[: len(BASE)] for row in rows],
        [(doc_id, *compute_base_metrics(text)) for doc_id, text in docs],
    )
    labels = dict(read_parquet_rows(small_dir, "labels", "doc_id", "quality"))
    matches = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(matches) >= 0.99 * len(matches)
