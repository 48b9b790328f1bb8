"""Tests for model inference, storage, validation and boosting."""

from __future__ import annotations

import math
import random
import time
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_matches_sql, assert_same_rows, get_executed_plan
from yescast.models import dataset, trees
from yescast.models.dataset import TrainingSet
from yescast.models.inputs import InputLayout, fit_input_layout
from yescast.models.store import ModelStore, save_models
from yescast.models.trees import NODE, BoostedModel, make_leaf_node
from yescast.operators.curves import ranking_aggregates
from yescast.operators.preparation import FeatureRecipe
from yescast.plans import evaluation, evaluation_sql, scoring, scoring_sql
from yescast.sources.tables import load_table

SYNTHETIC_RECIPE = FeatureRecipe(
    key="id", label="y", outlier_rules=(), bucket_sizes={}, drop=(), flags=()
)


@pytest.fixture(scope="module")
def data(spark, rough_dir) -> TrainingSet:
    return TrainingSet.build(
        load_table(spark, rough_dir, "invitations"), FeatureRecipe()
    )


def random_tree(n_inputs: int, depth: int, rng: random.Random) -> np.ndarray:
    nodes = []
    for i in range(2**depth - 1):
        threshold = rng.choice([0, 0.5, 1, 30, 700])
        missing_left = rng.random() < 0.5
        nodes.append(
            (
                rng.randrange(n_inputs),
                threshold,
                2 * i + 1,
                2 * i + 2,
                missing_left,
                0.0,
            )
        )
    return np.array(
        nodes + [make_leaf_node(rng.gauss(0, 0.3)) for _ in range(2**depth)], NODE
    )


def random_model(layout: InputLayout, depths: list[int], seed: int = 5) -> BoostedModel:
    """Build a random model. Every other tree splits only on numeric features to exercise missing-value branches."""
    rng = random.Random(seed)
    input_counts = [len(layout.inputs), len(layout.measures)]
    return BoostedModel(
        layout,
        -0.2,
        tuple(random_tree(input_counts[i % 2], d, rng) for i, d in enumerate(depths)),
    )


def test_small_and_large_tree_scores_match_reference_traversal(data, many_partitions):
    model = random_model(data.layout, [0, 1, 3, 7, 7, 8, 10, 10])
    for inputs, rate in data.rows.select(
        data.layout.vector(data.rows), model.score(data.rows)
    ).collect():
        assert rate == pytest.approx(
            brute_force.sigmoid(brute_force.predict_margin(model, inputs)), abs=1e-12
        )


def test_trees_with_identical_splits_are_traversed_once(data, monkeypatch):
    model, original_descend, traversals = (
        random_model(data.layout, [8, 8, 8]),
        trees._descend,
        [],
    )
    middle, first, last = model.trees
    rescaled = first.copy()
    flipped_missing = first.copy()
    rescaled["leaf_value"] *= 0.9
    flipped_missing["missing_left"] ^= True
    model = replace(
        model, trees=(first, rescaled, middle, rescaled, flipped_missing, last, last)
    )

    def spy_descend(tree, inputs):
        traversals.append(tree)
        return original_descend(tree, inputs)

    monkeypatch.setattr(trees, "_descend", spy_descend)
    columns = map(F.expr, trees.feature_columns(data.rows, [model]))
    table = (
        data.rows.select(*columns, data.layout.vector(data.rows).alias("inputs"))
        .toArrow()
        .combine_chunks()
    )
    *_, margins = trees.iter_staged_margins(model.payload(), table.to_batches()[0])
    assert margins == pytest.approx(
        [brute_force.predict_margin(model, row) for row in table["inputs"].to_pylist()],
        abs=1e-12,
    )
    assert len(traversals) == 4


def test_large_tree_traversal_does_not_copy_nodes_per_row():
    node_array_sizes = []

    class TrackedArray(np.ndarray):
        def __array_finalize__(self, _) -> None:
            if self.dtype == NODE:
                node_array_sizes.append(self.size)

    tree = np.array(
        [
            (0, 1.0, 1, 2, True, 0.0),
            make_leaf_node(1),
            (1, 1.0, 3, 4, False, 0.0),
            make_leaf_node(2),
            make_leaf_node(3),
        ],
        NODE,
    )
    inputs = np.tile([[0, np.nan, -np.inf, 1, np.inf, 2], [5, 5, 5, 0, 1, np.nan]], 100)
    assert (
        trees._descend(tree.view(TrackedArray), inputs).tolist()
        == [1, 1, 1, 3, 4, 4] * 100
    )
    assert max(node_array_sizes) == len(tree)


def test_scoring_treats_missing_feature_columns_as_zeros(spark, data):
    model = random_model(data.layout, [3, 3])
    df = spark.range(1)
    expected = brute_force.sigmoid(
        brute_force.predict_margin(model, [0.0] * len(data.layout.inputs))
    )
    assert_same_rows(df.select(model.score(df)), [(expected,)])


def test_scoring_prunes_unused_columns_and_does_not_shuffle(spark, tiny_dir):
    store = ModelStore(spark, tiny_dir)
    features_df = load_table(spark, tiny_dir, "creator_features")
    plan = get_executed_plan(
        features_df.select(
            *(model.score(features_df) for model in store.load(*store.listed))
        )
    )
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
        and "refreshed_at" not in plan
    )


def test_model_store_round_trip_is_lossless(spark, data, tmp_path):
    models = [
        replace(
            random_model(data.layout, [0, 4, 9]),
            model_id=7,
            knots=((0.1, 0.2), (0.9, 0.7)),
        ),
        replace(
            random_model(data.layout, []),
            model_id=8,
            kind="FOLD",
            slope=2.5,
            intercept=-1.0,
        ),
    ]
    save_models(spark, models, str(tmp_path / "store"))
    store = ModelStore(spark, str(tmp_path / "store"))
    assert (
        store.served().model_id,
        [member.model_id for member in store.calibrated_members()],
    ) == (7, [8])
    for saved, loaded in zip(models, store.load(*store.listed), strict=True):
        assert [tree.tolist() for tree in loaded.trees] == [
            tree.tolist() for tree in saved.trees
        ]
        assert vars(loaded.first(0)) == vars(saved.first(0))
    with pytest.raises(FileExistsError):
        save_models(spark, models, str(tmp_path / "store"))


def test_rejects_model_too_large_to_broadcast(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr("yescast.models.trees.MAX_NODES", 100)
    store = ModelStore(spark, tiny_dir)
    with pytest.raises(ValueError, match="tree nodes"):
        store.load(store.served())


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (evaluation.backtest_stored_models, evaluation_sql.BACKTEST_STORED_MODELS_SQL),
        (
            evaluation.monitor_served_models_job,
            evaluation_sql.MONITOR_SERVED_MODELS_JOB_SQL,
        ),
        (scoring.compare_model_tiers, scoring_sql.COMPARE_MODEL_TIERS_SQL),
        (
            scoring.score_calibrated_classifier,
            scoring_sql.SCORE_CALIBRATED_CLASSIFIER_SQL,
        ),
    ],
    ids=["backtest", "monitor", "compare", "calibrated"],
)
def test_models_are_scored_in_batches_when_total_nodes_exceed_limit(
    spark, tiny_dir, monkeypatch, plan, sql
):
    max_nodes = max(
        n
        for _, n in load_table(spark, tiny_dir, "tree_nodes")
        .groupBy("model_id")
        .count()
        .collect()
    )
    monkeypatch.setattr("yescast.models.trees.MAX_NODES", max_nodes)
    assert_matches_sql(plan(spark, tiny_dir), tiny_dir, sql)


def test_training_set_is_materialized_once_with_sparse_feature_vectors(data):
    assert set(data.train.rows.inputFiles()) | set(data.test.rows.inputFiles()) == set(
        data.rows.inputFiles()
    )
    for vector, inputs in data.train.rows.select(
        "features", data.layout.vector(data.rows)
    ).collect():
        assert isinstance(vector, SparseVector)
        assert vector.toArray()[: len(inputs)].tolist() == [
            -1e300 if value is None else value for value in inputs
        ]


def test_row_encoding_cost_is_independent_of_bucket_count(spark):
    df = spark.range(400).selectExpr(
        "id", "id % 3 AS x", "nullif(concat('g', id % 200), 'g7') AS game", "0 AS y"
    )

    def count_column_references(n_buckets: int) -> int:
        layout = fit_input_layout(
            df, replace(SYNTHETIC_RECIPE, bucket_sizes={"game": n_buckets})
        )
        encoded_df = dataset._with_feature_vector(
            df.withColumn("side", F.lit("train")).localCheckpoint(), layout
        )
        for (_, *vector), inputs in encoded_df.select(
            "features", layout.vector(df)
        ).collect():
            assert SparseVector(*vector).toArray().tolist() == [*inputs, inputs[0]]
        return get_executed_plan(encoded_df).count("game#")

    assert count_column_references(150) == count_column_references(3)


def test_rejects_feature_with_reserved_column_name(spark):
    with pytest.raises(ValueError, match="Side"):
        TrainingSet.build(
            spark.range(3).selectExpr("id", "1 AS Side", "0 AS y"), SYNTHETIC_RECIPE
        )
