"""Tests that distributed ranks, running aggregates and running medians match their single-task equivalents."""

from __future__ import annotations

import bisect
import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_executed_plan
from yescast.operators import ordering
from yescast.operators.cuts import constant_array, with_bin_index
from yescast.operators.medians import with_preceding_median
from yescast.runtime import create_local_df

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with about half its rows in one group, a null group key, ties and null values."""
    rng = random.Random(2)
    turns = rng.sample(range(-300_000, 300_000), 1198) + [-(2**31), 2**31 - 1]
    values = [None, 0.5, 0.5, *(rng.random() for _ in range(40))]
    records = [
        (rng.choice(["hot", "hot", "hot", None, "a", "b"]), turn, rng.choice(values))
        for turn in turns
    ]
    return create_local_df(spark, records, "team string, turn int, value double")


@pytest.mark.parametrize("groups", [[], ["team"], ["team", "value"], ["turn"]])
def test_ranks_match_window_row_number(rows, groups):
    order_by = [F.desc_nulls_last("value"), F.asc("turn")]
    expected_df = rows.withColumn(
        "rank_no", F.row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    )
    assert_same_rows(ordering.with_rank(rows, groups, order_by), expected_df.collect())


def test_ranks_many_groups_before_filtering_without_join_or_extra_shuffle(spark):
    ranked_df = ordering.with_rank(
        spark.range(300_000).selectExpr("id DIV 3 AS team", "id"),
        ["team"],
        [F.desc("id")],
    )
    filtered_df = ranked_df.filter("id % 1000 = 1")
    assert_same_rows(
        filtered_df, [(i // 3, i, 3 - i % 3) for i in range(1, 300_000, 1000)]
    )
    assert "Exchange" not in get_executed_plan(
        filtered_df
    ) and "Join" not in get_executed_plan(filtered_df)


def test_duplicate_rows_are_spread_across_partitions_and_numbered_without_gaps(spark):
    duplicates_df = spark.range(0, 16_000, numPartitions=16).selectExpr(
        "'hot' AS team", "0.5D AS value"
    )
    sorted_df = ordering.sort_rows(duplicates_df, ["team"], [F.desc("value")])
    assert (
        max(
            size
            for _, size in sorted_df.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 4000
    )
    assert sorted(
        row.rank_no for row in ordering.with_row_number(sorted_df, ["team"]).collect()
    ) == list(range(1, 16_001))


@pytest.mark.parametrize("n", [3, 1100])
def test_top_n_per_group(spark, n):
    df = spark.range(3000).selectExpr("id", "id < 2000 AS team")
    top_df = ordering.top_n_per_group(df, ["team"], [F.asc("id")], n)
    expected = [(i, i < 2000, i % 2000 + 1) for i in range(3000) if i % 2000 < n]
    assert_same_rows(top_df, expected)


def test_small_top_n_limit_is_applied_before_shuffle(rows):
    plan = get_executed_plan(
        ordering.top_n_per_group(rows, ["team"], [F.asc("turn")], 3)
    )
    assert "WindowGroupLimit" in plan.split("Exchange")[-1]


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_match_window_functions(rows, inclusive):
    aggregates = {
        name: (agg_fn, F.col("value"))
        for name, agg_fn in {"sum": F.sum, "high": F.max, "low": F.min}.items()
    }
    window = (
        Window.partitionBy("team")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    expected_df = rows.withColumns(
        {
            name: agg_fn(value).over(window)
            for name, (agg_fn, value) in aggregates.items()
        }
    )
    result_df = ordering.with_running_aggregates_by_counter(
        rows, ["team"], "turn", aggregates, inclusive=inclusive
    )
    assert_same_rows(result_df, expected_df.collect())


@pytest.mark.parametrize(
    "cuts",
    [[], [3], [1, 1, 4], [0, 2, 4, 6], list(range(9)), [n / 400 for n in range(3000)]],
)
def test_bin_index_matches_bisect(spark, cuts):
    binned_df = with_bin_index(
        spark.range(-1, 10),
        "passed",
        F.col("id"),
        constant_array(spark, cuts),
        len(cuts),
    )
    assert_same_rows(
        binned_df, [(value, bisect.bisect(cuts, value)) for value in range(-1, 10)]
    )


@pytest.mark.parametrize("block_rows", [1, 7, 64, 5000])
def test_preceding_median_is_exact_for_any_block_size(rows, block_rows):
    values_by_team, expected = {}, []
    for team, turn, value in sorted(rows.collect(), key=lambda row: row.turn):
        preceding = values_by_team.setdefault(team, [])
        expected.append(
            (team, turn, value, statistics.median(preceding) if preceding else None)
        )
        preceding += [] if value is None else [value]
    assert_same_rows(
        with_preceding_median(rows, ["team"], "turn", "value", 1200, block_rows),
        expected,
    )
