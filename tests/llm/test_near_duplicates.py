from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.brute_force import find_duplicate_groups, find_component_roots
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_parquet_rows,
    with_extra_columns,
)
from tests.support import assert_same_rows
from yescast.llm import near_duplicates, queries
from yescast.llm.components import connected_components
from yescast.llm.hyperminhash import (
    ShingleSets,
    band_keys,
    estimate_jaccard,
    expected_collisions,
    may_reach_threshold,
)
from yescast.llm.near_duplicates import (
    SimilarityConfig,
    cluster_near_duplicates,
    drop_near_duplicates,
)
from yescast.runtime import create_local_df


def numbered(prefix: object, start: int, end: int) -> str:
    return " ".join(f"{prefix}-{number}" for number in range(start, end))


def generate_near_duplicates(n_texts: int, seed: int) -> list[str]:
    """Generate texts by mutating a few words of earlier ones, so similarities fall on both sides of the threshold."""
    rng = random.Random(seed)
    texts = [generate_prose(100, seed).split()]
    for text_idx in range(1, n_texts):
        changed = set(rng.sample(range(100), rng.randint(1, 4)))
        texts.append(
            [
                f"new{text_idx}" if i in changed else word
                for i, word in enumerate(rng.choice(texts))
            ]
        )
    return list(map(" ".join, rng.sample(texts, n_texts)))


def make_sketch_pairs(n_pairs: int, size: int, shift: int) -> tuple[np.ndarray, ...]:
    """Return sketches and sizes for pairs of sets that share all but ``shift`` of their ``size`` elements."""
    a, b = (
        ShingleSets.of(
            pa.array([numbered(pair, start, start + size) for pair in range(n_pairs)]),
            1,
        )
        for start in (0, shift)
    )
    return a.registers(), b.registers(), a.sizes, b.sizes


def test_jaccard_estimate_corrects_for_random_collisions():
    a, b, *sizes = make_sketch_pairs(3000, 300, 300)
    assert ((a == b) & (a > 0)).sum() == pytest.approx(
        expected_collisions(*sizes).sum(), rel=0.3
    )
    assert abs(estimate_jaccard(a, b, *sizes).mean()) < 5e-5


@pytest.mark.parametrize("size", [9, 90, 900])
def test_pairs_at_threshold_share_lsh_bucket_and_pass_prefilter(size):
    a, b, *sizes = make_sketch_pairs(500, size, size // 9)
    assert estimate_jaccard(a, b, *sizes).mean() == pytest.approx(0.8, abs=0.005)
    assert (band_keys(a, 6) == band_keys(b, 6)).any(
        axis=1
    ).all() and may_reach_threshold(a, b, *sizes, 0.8).all()
    assert not (band_keys(a[1:], 6) == band_keys(b[:-1], 6)).any()
    assert not may_reach_threshold(*make_sketch_pairs(100, size, size // 3), 0.8).any()


@pytest.mark.parametrize("links_per_task", [20, 1000])
def test_connected_components_of_chains_stars_and_random_graph(spark, links_per_task):
    rng = random.Random(0)
    edges = [
        *pairwise(range(150)),
        *pairwise(rng.sample(range(200, 400), 200)),
        *((599, n) for n in range(400, 599)),
    ]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(200)]
    expected = [
        (node, root)
        for node, root in find_component_roots(range(900), edges).items()
        if node != root
    ]
    edges_df = create_local_df(spark, edges, "a bigint, b bigint").repartition(16)
    assert_same_rows(connected_components(edges_df, links_per_task), expected)


def test_clusters_match_brute_force(spark, many_partitions):
    long_text = generate_prose(80_000, 1)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "a b",
        "A\tb",
        "a b c",
        long_text,
        f"{long_text} end",
        *generate_near_duplicates(150, 2),
    ]
    texts += [
        numbered("at", 0, 11),
        numbered("at", 0, 13),
        numbered("below", 0, 82),
        numbered("below", 0, 103),
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), SimilarityConfig(shingle_words=4), block_members=7
    )
    assert_same_rows(clusters_df, find_duplicate_groups(dict(enumerate(texts)), 4))


def test_finds_all_duplicates_when_texts_share_one_bucket(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates,
        "band_keys",
        lambda registers, _: np.zeros((len(registers), 1), np.int64),
    )
    texts = [
        generate_prose(100, 9),
        *generate_near_duplicates(60, 3),
        *generate_near_duplicates(30, 4),
    ]
    texts += [
        numbered("long", 0, 16_004),
        numbered("long", 0, 20_004),
        numbered("long", 4001, 20_004),
    ]
    clusters_df = cluster_near_duplicates(documents(spark, texts), block_members=8)
    assert_same_rows(clusters_df, find_duplicate_groups(dict(enumerate(texts)), 5))


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    text = generate_prose(50, 1)
    other_text = generate_prose(50, 2)
    rows = [
        (None, text),
        (-5, text),
        (-5, text),
        (7, text + " more"),
        (8, None),
        (8, other_text),
    ]
    docs = with_extra_columns(
        create_local_df(spark, rows, "doc_id bigint, text string"), "kept", "pivot", "a"
    )
    expected = [
        (None, 46, None, True),
        (-5, 46, -5, True),
        (7, 47, -5, False),
        (8, 46, 8, True),
    ]
    assert_same_rows(cluster_near_duplicates(docs), expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(None, text), (-5, text), (8, other_text)],
    )


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        SimilarityConfig(min_percent=0)


def test_report_matches_brute_force(spark, small_dir):
    expected = find_duplicate_groups(
        dict(read_parquet_rows(small_dir, "documents", "doc_id", "text")), 4
    )
    assert_same_rows(queries.near_duplicate_groups(spark, small_dir), expected)
