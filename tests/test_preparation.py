"""Tests for column selection, outlier removal, category bucketing, encoding and train/test splits."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_executed_plan, run_query
from yescast.models.inputs import InputLayout, fit_input_layout
from yescast.operators.categories import estimate_top_values, top_values, with_buckets
from yescast.operators.preparation import (
    FeatureRecipe,
    OutlierRule,
    prepare_training_data,
    remove_outliers,
)
from yescast.operators.sampling import exact_stratified_split, hash_split
from yescast.plans import preparation
from yescast.plans.preparation_sql import CATEGORY_SHARES_SQL
from yescast.plans.shared_sql import TRAINING_ROWS_CTE
from yescast.runtime import create_local_df
from yescast.sources.tables import load_table

MINIMAL_RECIPE = FeatureRecipe(
    key="id", label="y", outlier_rules=(), bucket_sizes={}, drop=(), flags=()
)


def test_remove_outliers_keeps_boundary_and_missing_values(spark):
    valid_values = [0.0, 700.0, None, math.nan]
    df = create_local_df(spark, zip([*valid_values, -1.0, 700.5, math.inf]), "x double")
    assert_same_rows(
        remove_outliers(
            df, [OutlierRule("x", 700), OutlierRule("x", 0, is_above=False)]
        ),
        zip(valid_values),
    )


@pytest.mark.parametrize(
    "change",
    [
        {"outlier_rules": [OutlierRule("typo", 1)]},
        {"bucket_sizes": {"typo": 1}},
        {"drop": ["typo"]},
        {"flags": ["typo"]},
    ],
)
def test_rejects_recipe_with_unknown_column(spark, tiny_dir, change):
    with pytest.raises(ValueError, match="typo"):
        prepare_training_data(
            load_table(spark, tiny_dir, "invitations"), FeatureRecipe(**change)
        )


@pytest.mark.parametrize(
    ("size", "n_kept"), [(None, 4), (0, 0), (2, 2), (9, 4), (5000, 4), (-1, 3), (-9, 0)]
)
def test_top_values_respects_size_limit(spark, many_partitions, size, n_kept):
    df = create_local_df(
        spark, zip(["z", "z", "z", "b", "b", "a", "a", "", None]), "f string"
    )
    ranked = [
        ("f", 1, "z", 3, 3 / 8),
        ("f", 2, "a", 2, 5 / 8),
        ("f", 3, "b", 2, 7 / 8),
        ("f", 4, "", 1, 1.0),
    ]
    assert_same_rows(top_values(df, {"f": size}), ranked[:n_kept])


@pytest.mark.parametrize("size", [0, 3, 1500])
def test_bucketing_is_consistent_across_vocabulary_sizes(spark, size):
    values = [None, *(f"{n:04}" for n in range(2000))]
    df = create_local_df(spark, zip(values), "f string")
    expected = [
        (value, value if value is None or int(value) < size else "Other")
        for value in values
    ]
    assert_same_rows(with_buckets(df, top_values(df, {"f": size}), ["f"]), expected)


@pytest.mark.parametrize("folder", ["small_dir", "rough_dir", "empty_dir"])
def test_estimated_top_values_are_exact_within_sketch_capacity(
    spark, many_partitions, request, folder
):
    data_dir = request.getfixturevalue(folder)
    sql = f"""SELECT feature, row_number() OVER (PARTITION BY feature ORDER BY n DESC, category_value) AS place,
                        category_value, n
                 FROM ({CATEGORY_SHARES_SQL}) QUALIFY place <= if(feature = 'most_played_game', 25, 10)"""
    assert_same_rows(
        preparation.top_category_values_approx(spark, data_dir),
        run_query(data_dir, sql),
    )


def test_estimate_top_values_finds_heavy_hitters_in_high_cardinality_column(spark):
    df = spark.range(300_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 300 = 1 THEN -2 ELSE id END AS f"
    )
    rows = estimate_top_values(df, {"f": 5}).collect()
    assert [row.category_value for row in rows[:2]] == ["-1", "-2"] and len(
        {row.category_value for row in rows}
    ) == 5
    assert [row.n_estimate for row in rows] == pytest.approx(
        [100_000, 1000, 1, 1, 1], abs=150
    )


@pytest.mark.parametrize(
    "data_type", ["int", "double", "boolean", "decimal(3,1)", "string"]
)
def test_flag_input_names_are_independent_of_column_type(spark, data_type):
    df = spark.sql(
        f"SELECT 1 AS id, 1 AS y, CAST(col1 AS {data_type}) AS f FROM VALUES (0), (1), (NULL)"
    )
    aligned_df = fit_input_layout(df, replace(MINIMAL_RECIPE, flags=["f"])).align(df)
    assert aligned_df.columns == ["f_0", "f_1"]
    assert_same_rows(aligned_df, [(1.0, 0.0), (0.0, 1.0), (0.0, 0.0)])


def test_layout_encodes_numbers_and_strings_skips_dates_and_round_trips(spark):
    df = spark.sql(
        """SELECT 1 AS id, 0 AS y, col1 AS tone, 1.5 AS price, current_date() AS day, col2 AS game
           FROM VALUES ('a.b', 'Other'), ('', 'Other'), ('', 'rare')"""
    )
    layout = fit_input_layout(df, replace(MINIMAL_RECIPE, bucket_sizes={"game": 1}))
    assert layout.names == ["price", "tone_", "tone_a.b", "game_bucket_Other"]
    assert_same_rows(
        layout.align(df),
        [(1.5, 0.0, 1.0, 1.0), (1.5, 1.0, 0.0, 1.0), (1.5, 1.0, 0.0, 1.0)],
    )
    assert InputLayout.from_table(layout.to_table(spark)) == layout


def test_layout_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="too many values"):
        fit_input_layout(
            spark.range(2000).selectExpr("id", "0 AS y", "string(id) AS name"),
            MINIMAL_RECIPE,
        )


def test_align_fills_missing_columns_and_keeps_vocabularies_separate(spark):
    names = [
        "followers",
        "retired",
        "country_bucket_language",
        "language_bucket_Other",
        "tips_30_d",
    ]
    layout = InputLayout.from_names(names)
    assert (layout.vocabulary("country"), layout.vocabulary("language")) == (
        ["language"],
        ["Other"],
    )
    df = spark.sql(
        "SELECT double('nan') AS tips_30_d, 'language' AS language, NULL AS country, 1 AS extra"
    )
    assert_same_rows(layout.align(df), [(0.0, 0.0, 0.0, 1.0, None)])


@pytest.mark.parametrize("folder", ["small_dir", "rough_dir", "empty_dir"])
def test_exact_split_preserves_rows_and_class_proportions(
    spark, many_partitions, request, folder
):
    data_dir = request.getfixturevalue(folder)
    rows = preparation.stratified_split(spark, data_dir).collect()
    expected = run_query(
        data_dir,
        f"WITH {TRAINING_ROWS_CTE} SELECT application_id, is_accept FROM training_rows",
    )
    assert_same_rows([row[:2] for row in rows], expected)
    for label in (0, 1):
        splits = [row.side for row in sorted(rows) if row.is_accept == label]
        assert (
            splits.count("test")
            == round(len(splits) / 5)
            == len(splits) - splits.count("train")
        )
        if len(splits) >= 5000:
            assert (
                0.17
                < splits[: len(splits) // 2].count("test") / (len(splits) // 2)
                < 0.23
            )


def test_exact_split_ignores_partitioning_depends_on_seed_and_splits_duplicates(
    spark, many_partitions
):
    df = spark.range(399).selectExpr(
        "string(least(id, 249)) AS key", "int(id < 58) AS y"
    )
    rows = exact_stratified_split(df, "y", "key").collect()
    assert Counter(row.y for row in rows if row.side == "test") == {1: 12, 0: 68}
    assert rows.count(("249", 0, "test")) == 30
    assert_same_rows(
        exact_stratified_split(
            df.repartition(5).sortWithinPartitions(F.desc("key")), "y", "key"
        ),
        rows,
    )
    assert sorted(exact_stratified_split(df, "y", "key", seed=1).collect()) != sorted(
        rows
    )


def test_exact_split_shuffles_only_boundary_rows(spark):
    split_df = exact_stratified_split(
        spark.range(200_000, numPartitions=3).selectExpr("id", "id % 2 AS y"), "y", "id"
    )
    assert "rangepartitioning" not in get_executed_plan(split_df)
    assert split_df.filter("side = 'test'").count() == 40_000
    assert (
        split_df.withColumn("place", F.spark_partition_id())
        .filter("place >= 3")
        .count()
        < 200
    )


def test_hash_split_approximates_ratio_avoids_shuffle_and_is_stable(spark, small_dir):
    split_df = preparation.stratified_split_approx(spark, small_dir)
    assert "Exchange" not in get_executed_plan(split_df)
    rows = set(split_df.collect())
    for label in (0, 1):
        splits = [row.side for row in rows if row.is_accept == label]
        assert abs(splits.count("test") / len(splits) - 0.2) < 2 / math.sqrt(
            len(splits)
        )
    assert (
        set(
            hash_split(
                split_df.drop("side").filter("is_accept = 1").repartition(3),
                "application_id",
            ).collect()
        )
        < rows
    )
