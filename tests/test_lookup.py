"""Tests for key-based joins and filters, including skew handling for hot keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_executed_plan, settings
from yescast.operators.columns import union_by_name
from yescast.operators.lookup import (
    skew_safe_join,
    broadcast_if_small,
    filter_by_keys,
    merge,
)
from yescast.runtime import create_local_df
from yescast.sources.tables import load_table

AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.mark.parametrize(
    "listed", [[], ["a", "a", "it's"], ["a", "it's", *map(str, range(3000)), "a"]]
)
def test_filter_by_keys_does_not_duplicate_rows_for_any_list_size(spark, listed):
    keys = ["a", "a", "A", "a ", "it's", "", None]
    df = create_local_df(spark, zip(keys), "key string")
    assert_same_rows(
        filter_by_keys(df, "key", listed), [(key,) for key in keys if key in listed]
    )


def test_short_key_list_is_pushed_down_to_scan(spark, tiny_dir):
    filtered_df = filter_by_keys(
        load_table(spark, tiny_dir, "sponsorships"), "campaign_id", [1, 2]
    )
    assert "PushedFilters: [In(campaign_id" in get_executed_plan(filtered_df)


def test_null_key_matches_neither_null_nor_empty_string(spark):
    df = create_local_df(spark, [("",), (None,)], "key string")
    lookup_df = create_local_df(spark, [("", 1), (None, 2)], "key string, n int")
    assert_same_rows(skew_safe_join(df, lookup_df, "key"), [("", 1), (None, None)])
    assert_same_rows(filter_by_keys(df, "key", lookup_df), [("",)])


def test_merge_joins_many_to_many_and_suffixes_overlapping_columns(spark):
    left_df = create_local_df(
        spark, [(1, "a"), (2, "a"), (3, "z")], "v int, key string"
    )
    right_df = create_local_df(
        spark,
        [("a", 8, "x"), ("a", 9, "y"), ("c", 7, "x")],
        "key string, v int, w string",
    )
    merged_df = merge(left_df, right_df, "key")
    assert merged_df.columns == ["v_x", "key", "v_y", "w"]
    assert_same_rows(
        merged_df, [(v, "a", *rest) for v in (1, 2) for rest in ((8, "x"), (9, "y"))]
    )


def test_merge_spreads_key_skewed_on_both_sides_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("yescast.operators.lookup.TILE_ROWS", 20)
    left = [("hot", n % 7) for n in range(300)] + [
        ("cold", 1),
        ("lone", 2),
        *[(None, 3)] * 50,
        ("few here", 4),
    ]
    right = [("hot", n % 3) for n in range(100)] + [
        ("cold", 5),
        *[(None, 6), ("few here", 7), ("unlisted", 8)] * 50,
    ]
    merged_df = merge(
        create_local_df(spark, left, "key string, a int"),
        create_local_df(spark, right, "key string, b int"),
        "key",
    )
    assert_same_rows(
        merged_df,
        [
            (key, a, b)
            for key, a in left
            for right_key, b in right
            if key and key == right_key
        ],
    )
    assert (
        max(
            size
            for _, size in merged_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 30_000 / 3
    )


def test_union_aligns_columns_by_name(spark):
    dfs = [spark.sql("SELECT 1 AS a, 2 AS b"), spark.sql("SELECT 3 AS c, 4 AS a")]
    assert_same_rows(union_by_name(dfs), [(1, 2, None), (4, None, 3)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "merge"])
def test_aqe_splits_skewed_partition(spark, how):
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS key", "md5(string(id))"
    )
    keys_df = spark.range(0, 90_000, 5).selectExpr("string(id) AS key")
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        joined_df = (
            merge(df, keys_df, "key")
            if how == "merge"
            else skew_safe_join(df, keys_df.groupBy("key").count(), "key", how)
        )
        assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize(("width", "is_broadcast"), [(10, True), (1000, False)])
def test_broadcasts_only_when_measured_size_is_within_limit(
    spark, monkeypatch, width, is_broadcast
):
    monkeypatch.setattr("yescast.operators.lookup.MAX_BROADCAST_BYTES", 5000)
    lookup_df = broadcast_if_small(
        spark.range(10).withColumn("text", F.lit("x" * width))
    )
    joined_df = spark.range(100).join(lookup_df, "id").agg(F.sum("id"))
    assert (
        "BroadcastHashJoin" in get_executed_plan(joined_df)
    ) == is_broadcast and joined_df.first()[0] == 45
