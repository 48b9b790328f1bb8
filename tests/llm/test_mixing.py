from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.brute_force import split_words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_prose,
    read_parquet_rows,
    with_extra_columns,
)
from tests.support import assert_same_rows, settings
from yescast.llm import queries
from yescast.llm.mixing import allocate_capped_budget, plan_mix
from yescast.runtime import create_local_df

SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS = {"big": 1, "mid": 2, "tiny": 3, None: 1}
ROWS = [
    *((i, "big", generate_prose(20 + i, i)) for i in range(100)),
    (100, "big", generate_prose(20_000, 0)),
    *((i, "mid", f"\n {generate_prose(200, i)}\t") for i in range(101, 141)),
    (141, "tiny", generate_prose(7, 0)),
    (142, "unweighted", generate_prose(50, 0)),
    *((i, None, text) for i, text in enumerate(EDGE_CASE_TEXTS, 143)),
]


def reference_capped_allocation(
    budget: float, weights: list[float], caps: list[float]
) -> list[float]:
    capped = set()
    while True:
        remaining_weight = (
            sum(weight for i, weight in enumerate(weights) if i not in capped) or 1
        )
        rate = (budget - sum(caps[i] for i in capped)) / remaining_weight
        shares = [
            caps[i] if i in capped else rate * weight
            for i, weight in enumerate(weights)
        ]
        if not (over_cap := {i for i, share in enumerate(shares) if share > caps[i]}):
            return shares
        capped |= over_cap


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(create_local_df(spark, ROWS, SCHEMA), WEIGHTS, block_words=16)


@pytest.fixture(scope="module")
def pieces(mix):
    return sorted(mix.texts().collect(), key=lambda chunk: (chunk.slot, chunk.position))


def test_capped_allocation_matches_iterative_reference():
    rng = random.Random(0)
    for _ in range(300):
        weights = [rng.randint(0, 3) for _ in range(6)]
        caps = [rng.choice([0, 5, 5, 30, 200]) for _ in range(6)]
        assert allocate_capped_budget(100, weights, caps) == pytest.approx(
            reference_capped_allocation(100, weights, caps)
        )
    with pytest.raises(ValueError):
        allocate_capped_budget(1, [-1], [1])


def test_sources_meet_targets_within_three_epochs(mix, pieces):
    rows = mix.usage().collect()
    words_by_source = Counter()
    words_by_doc = Counter()
    for chunk in pieces:
        words_by_source[chunk.source] += chunk.n_words
        words_by_doc[chunk.doc_id] += len(split_words(chunk.text))
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(split_words(text)) for doc_id, _, text in ROWS
    }
    assert all(words_by_source[row.source] == round(row.target) for row in rows)
    assert all(words_by_doc[row.doc_id] == row.taken <= 3 * row.size for row in rows)
    assert (words_by_source["tiny"], words_by_source["unweighted"]) == (
        21,
        0,
    ) and words_by_source["mid"] == pytest.approx(2 * words_by_source["big"], abs=2)


def test_slots_are_equal_sized_and_every_prefix_preserves_source_proportions(pieces):
    slot_sizes, slot_sources = Counter(), {}
    for chunk in pieces:
        assert (
            chunk.position == slot_sizes[chunk.slot]
            and slot_sources.setdefault(chunk.slot, chunk.source) == chunk.source
        )
        slot_sizes[chunk.slot] += chunk.n_words
    last_slots = {source: slot for slot, source in slot_sources.items()}.values()
    assert all(
        n_words == 16 for slot, n_words in slot_sizes.items() if slot not in last_slots
    )
    totals = Counter(slot_sources.values())
    running_counts = Counter()
    for n_slots, slot_source in enumerate(slot_sources.values(), 1):
        running_counts[slot_source] += 1
        assert all(
            abs(running_counts[source] - n_slots * n / len(slot_sources)) < 4
            for source, n in totals.items()
        )


def test_chunks_reconstruct_texts_and_each_epoch_is_reshuffled(pieces):
    rebuilt = defaultdict(str)
    for chunk in pieces:
        if chunk.source == "mid":
            rebuilt[chunk.epoch, chunk.doc_id] += chunk.text
    first_order, second_order = (
        [doc_id for doc_epoch, doc_id in rebuilt if doc_epoch == epoch]
        for epoch in (0, 1)
    )
    assert (
        sorted(first_order)
        == sorted(second_order)
        == list(range(101, 141))
        != first_order
        != second_order
    )
    assert all(
        rebuilt[epoch, doc_id] == ROWS[doc_id][2]
        for epoch in (0, 1)
        for doc_id in first_order
    )


def test_schedule_depends_on_seed_but_not_partitioning(spark, pieces):
    docs = create_local_df(spark, ROWS[::-1], SCHEMA).repartition(5)
    schedule = {chunk[:-1] for chunk in pieces}
    with settings(spark, {"spark.sql.shuffle.partitions": 23}):
        assert_same_rows(plan_mix(docs, WEIGHTS, block_words=16).schedule, schedule)
    assert (
        set(
            map(
                tuple,
                plan_mix(docs, WEIGHTS, block_words=16, seed=1).schedule.collect(),
            )
        )
        != schedule
    )


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [(1, "a", "x y"), (1, "a", "x y"), (None, "a", "z"), (2, "b", None)]
    docs = with_extra_columns(
        create_local_df(spark, rows, SCHEMA), "size", "slot", "target"
    )
    expected = [(1, 2, 2, 2.0, 2, "a", 0), (2, 0, 0, 0.0, 0, "b", None)]
    assert_same_rows(plan_mix(docs, queries.rotating_weights).usage(), expected)


def test_handles_empty_input_and_rejects_too_many_sources(spark):
    empty_mix = plan_mix(create_local_df(spark, [], SCHEMA), WEIGHTS)
    assert empty_mix.usage().collect() == empty_mix.texts().collect() == []
    with pytest.raises(ValueError, match="sources"):
        plan_mix(create_local_df(spark, ROWS, SCHEMA), WEIGHTS, max_sources=2)


def test_report_matches_reference_allocation_with_rotating_weights(spark, small_dir):
    sizes, sampled_words = Counter(), Counter()
    for source, text in sorted(
        read_parquet_rows(small_dir, "documents", "source", "text")
    ):
        sizes[source] += len(split_words(text))
    weights = ([1, 2, 3] * len(sizes))[: len(sizes)]
    targets = dict(
        zip(
            sizes,
            reference_capped_allocation(
                sizes.total(), weights, [3 * size for size in sizes.values()]
            ),
            strict=True,
        )
    )
    for row in queries.source_mix(spark, small_dir).collect():
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)
