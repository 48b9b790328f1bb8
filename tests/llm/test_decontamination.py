from __future__ import annotations

from hashlib import sha256

import pytest

from tests.llm.brute_force import build_benchmark_windows, compute_overlap
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_parquet_rows,
    with_extra_columns,
)
from tests.support import assert_same_rows, get_executed_plan
from yescast.llm import queries
from yescast.llm.decontamination import decontaminate, find_overlaps
from yescast.runtime import create_local_df

PASSAGE = generate_prose(30, 1)
WORDS = PASSAGE.split()
ITEMS = [
    (10, " ".join(WORDS[:20])),
    (9, " ".join(WORDS[5:])),
    (9, " ".join(WORDS[5:])),
    (2, "Très-court 7"),
    (None, "item without id"),
    (4, "la " * 40),
    (5, None),
    (6, "?!"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    PASSAGE,
    PASSAGE,
    "😀é " + ",\n".join(WORDS[:13]).upper(),
    " ".join(WORDS[:12]),
    " ".join(WORDS[12:20]),
    "très court 7 très court 7, TRÈS court 7; item without id",
    "la " * 500,
    f"{generate_prose(247, 2)} {' '.join(WORDS[:13])}",
    f"{generate_prose(248, 2)} {' '.join(WORDS[:13])}",
    f"{generate_prose(60_000, 3)} {PASSAGE} ünd",
]


def benchmark(spark, items=ITEMS):
    return create_local_df(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300}, {"block_bytes": 200}])
def test_overlaps_match_brute_force_across_shard_and_block_sizes(spark, sizes):
    windows = build_benchmark_windows(ITEMS)
    rows = sorted(
        find_overlaps(
            documents(spark, TEXTS).coalesce(1), benchmark(spark), **sizes
        ).collect()
    )
    assert [(row.n_words, row.n_hit, row.item_ids, row.spans) for row in rows] == [
        compute_overlap(t, windows) for t in TEXTS
    ]
    assert [row.doc_id - len(EDGE_CASE_TEXTS) for row in rows if row.contaminated] == [
        0,
        1,
        2,
        5,
        6,
        7,
    ]


def test_windows_do_not_cross_document_boundaries(spark):
    docs = create_local_df(
        spark, [(" ".join(WORDS[:7]),), (" ".join(WORDS[7:14]),)], "text string"
    ).coalesce(1)
    assert [row.n_hit for row in find_overlaps(docs, benchmark(spark)).collect()] == [
        0,
        0,
    ]


def test_drops_contaminated_documents_and_removes_small_overlaps(spark):
    prefix = "é " + generate_prose(400, 4)
    suffix = generate_prose(400, 5)
    docs = with_extra_columns(
        documents(spark, [PASSAGE, f"{prefix} {PASSAGE} {suffix}", prefix, None]),
        "spans",
        "n_chars",
    )
    clean_df = decontaminate(docs, with_extra_columns(benchmark(spark), "end"))
    clean_text = f"{prefix} . {suffix}"
    assert clean_df.columns == docs.columns
    expected = [
        (1, clean_text, len(clean_text), "spans"),
        (2, prefix, len(prefix), "spans"),
        (3, None, None, "spans"),
    ]
    assert_same_rows(clean_df.select("doc_id", "text", "n_chars", "spans"), expected)


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    docs = with_extra_columns(
        create_local_df(spark, [(None, PASSAGE)] * 2, "doc_id bigint, text string"),
        "n_hit",
    )
    overlaps_df = find_overlaps(docs, benchmark(spark)).select(
        "doc_id", "n_hit", "found"
    )
    assert_same_rows(overlaps_df, [(None, 30, "found")] * 2)


def test_handles_empty_inputs(spark):
    assert find_overlaps(documents(spark, []), benchmark(spark)).collect() == []
    overlaps_df = find_overlaps(documents(spark, [PASSAGE, None]), benchmark(spark, []))
    assert_same_rows(
        overlaps_df.select("n_words", "n_hit", "contaminated"),
        [(30, 0, False), (0, 0, False)],
    )


def test_report_matches_brute_force_without_shuffle(spark, small_dir):
    windows = build_benchmark_windows(
        read_parquet_rows(small_dir, "benchmark", "item_id", "text")
    )
    expected = []
    for doc_id, text in read_parquet_rows(small_dir, "documents", "doc_id", "text"):
        n_words, n_hit, item_ids, _ = compute_overlap(text, windows)
        digest = sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                n_hit,
                len(item_ids),
                digest,
                0 < n_hit and 20 * n_hit >= n_words,
            )
        )
    report_df = queries.benchmark_overlap(spark, small_dir)
    assert_same_rows(report_df.drop("removal_spans"), expected)
    assert any(row[-1] for row in expected) and "Exchange" not in get_executed_plan(
        report_df
    )
