"""Tests for metric edge cases, approximate metrics, calibration, quality gates and hyperparameter importance."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows, get_executed_plan, run_query
from yescast.functions.metrics import METRIC_NAMES, find_objective, metric_columns
from yescast.functions.rates import assign_tier
from yescast.operators import calibration, curves
from yescast.plans import evaluation, history, scoring, shared_sql
from yescast.plans.scoring_sql import SCORE_ALL_CREATORS_SQL
from yescast.plans.shared_sql import LABELLED_CTE, SERVED_MODEL_CTE, TRAINING_ROWS_CTE
from yescast.runtime import create_local_df
from yescast.schema import HYPERPARAMETERS


def make_synthetic_predictions() -> dict[str | None, brute_force.Pairs]:
    rng = random.Random(3)
    calibrated_pairs = [
        (int(rng.random() < p), p) for p in (rng.random() for _ in range(3000))
    ]
    return {
        "graded": calibrated_pairs,
        None: [(label, round(p, 1)) for label, p in calibrated_pairs],
        "reversed": [(label, 1e6 - 1e3 * p) for label, p in calibrated_pairs[:300]],
        "narrow": [(label, 0.5 + 1e-9 * p) for label, p in calibrated_pairs[:300]],
        "far outlier": [*calibrated_pairs[:300], (1, 1e7)],
        "barely overlapping": [(int(n > 500), n / 1000) for n in range(1000)]
        + [(1, 0.4995)],
        "rare": [
            (int(rng.random() < p**60 / 4), p)
            for p in (rng.random() for _ in range(6000))
        ],
        "separated": [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)],
        "constant": [(0, 0.3), (1, 0.3), (0, 0.3)],
        "all declined": [(0, 0.0), (0, -0.0), (0, 0.7)],
    }


@pytest.fixture(scope="module")
def cases() -> dict:
    return make_synthetic_predictions()


@pytest.fixture
def labelled(spark, cases, many_partitions):
    rows = [(name, *pair) for name, pairs in cases.items() for pair in pairs]
    return create_local_df(spark, rows, "name string, is_accept int, prediction double")


def load_predictions(data_dir: str) -> dict[int, brute_force.Pairs]:
    pairs = defaultdict(list)
    sql = (
        f"WITH {LABELLED_CTE} SELECT candidate_id, is_accept, prediction FROM labelled"
    )
    for candidate_id, *pair in run_query(data_dir, sql):
        pairs[candidate_id].append(tuple(pair))
    return pairs


def check_estimates(result, cases):
    rows = result.collect()
    assert len(rows) == len(cases)
    for name, n, n_accepts, estimate in rows:
        assert (n, n_accepts) == (
            len(cases[name]),
            sum(label for label, _ in cases[name]),
        )
        assert 0 <= estimate <= 1 and estimate == pytest.approx(
            brute_force.average_precision(cases[name]), abs=0.01
        )


def check_isotonic(result, cases):
    expected = [
        (name, step_no, *step, step[3] / step[2])
        for name, pairs in cases.items()
        for step_no, step in enumerate(brute_force.isotonic_steps(pairs), 1)
    ]
    assert_same_rows(result, expected)


def check_sigmoid(result, cases):
    """Assert that each fit has zero gradient, which is equivalent to optimality as the log-likelihood is concave."""
    rows = result.collect()
    assert len(rows) == len(cases)
    for name, n, slope, intercept, loss in rows:
        labels, scores = map(np.array, zip(*cases[name]))
        declined = scores[labels == 0]
        accepted = scores[labels == 1]
        assert n == len(labels)
        if (
            labels.min() == labels.max()
            or declined.max() <= accepted.min()
            or accepted.max() <= declined.min()
        ):
            assert (slope, intercept, loss) == (None, None, None)
            continue
        rates = np.array(
            [brute_force.sigmoid(slope * score + intercept) for score in scores]
        )
        standardised = (scores - np.median(scores)) / np.ptp(
            np.quantile(scores, [0.01, 0.99])
        )
        assert (
            abs(np.mean(labels - rates)) < 1e-7
            and abs(np.mean((labels - rates) * standardised)) < 1e-7
        ), name
        assert loss == pytest.approx(
            brute_force.log_loss(list(zip(labels, rates))), rel=1e-6
        )


CHECKS = {
    "estimate": (
        curves.estimate_average_precision,
        evaluation.average_precision_approx,
        check_estimates,
    ),
    "isotonic": (
        calibration.fit_isotonic,
        evaluation.fit_isotonic_calibration,
        check_isotonic,
    ),
    "sigmoid": (
        calibration.fit_sigmoid,
        evaluation.fit_sigmoid_calibration,
        check_sigmoid,
    ),
}


@pytest.mark.parametrize("kind", CHECKS)
def test_operators_on_edge_case_predictions(labelled, cases, kind):
    operator, _, check = CHECKS[kind]
    check(operator(labelled, ["name"]), cases)


@pytest.mark.parametrize("folder", ["small_dir", "rough_dir", "empty_dir"])
@pytest.mark.parametrize("kind", CHECKS)
def test_plans_on_stored_predictions(spark, request, kind, folder):
    data_dir = request.getfixturevalue(folder)
    _, plan, check = CHECKS[kind]
    check(plan(spark, data_dir), load_predictions(data_dir))


@pytest.mark.parametrize("folder", ["rough_dir", "empty_dir"])
def test_recalibration_matches_isotonic_fit_on_current_invitations(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    scores_sql = f"WITH RECURSIVE {TRAINING_ROWS_CTE}, {SERVED_MODEL_CTE}, {shared_sql.scores('training_rows', 'served')} FROM scores"
    steps = brute_force.isotonic_steps(
        run_query(data_dir, f"SELECT is_accept, rate FROM ({scores_sql})")
    )
    knots = sorted(
        {
            (score, n_accepts / n)
            for low, high, n, n_accepts in steps
            for score in (low, high)
        }
    )
    creators = run_query(
        data_dir, f"SELECT channel_id, predicted_rate FROM ({SCORE_ALL_CREATORS_SQL})"
    )
    expected = [
        (channel_id, rate, np.interp(rate, *zip(*knots)))
        for channel_id, rate in creators
    ]
    assert_same_rows(
        scoring.recalibrate_served_model(spark, data_dir).drop("segment"), expected
    )


def test_edge_case_predictions_are_partitioned_into_many_small_slices(labelled):
    counts_df, n_slices = curves.counts_by_score(labelled, ["name"])
    assert n_slices > 256
    assert (
        counts_df.groupBy("name", "slice_no").count().agg(F.max("count")).first()[0]
        < 2 * curves.ROWS_PER_SLICE
    )


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        (
            [(0, 0.2), (1, 0.5)],
            {"precision": 0, "recall": 0, "f_beta": 0, "average_precision": 1},
        ),
        (
            [(0, 0.9), (0, 0.1)],
            {"precision": 0, "recall": 0, "average_precision": 0, "r2": 0},
        ),
        ([(1, 1.0), (1, 1.0)], {"r2": 1, "rmse": 0, "label_average_precision": 1}),
        ([(0, 1e-200)], {"r2": 0}),
        ([(1, 0.0), (0, 7.0)], {"log_loss": -math.log(1e-15), "r2": -99}),
        (
            [(1, 0.4), (0, 0.4), (0, 0.4), (0, 0.4)],
            {"average_precision": 0.25, "label_average_precision": 0.25},
        ),
    ],
)
def test_metric_edge_cases(spark, pairs, expected):
    df = create_local_df(spark, pairs, "is_accept int, prediction double").withColumn(
        "name", F.lit("a")
    )
    actual = (
        curves.ranking_aggregates(df, ["name"])
        .select(*metric_columns(*METRIC_NAMES))
        .first()
    )
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_quantiles_from_skewed_partitions_are_merged_in_buckets(spark):
    # The first partition holds half of the rows and all low values, so merge buckets must be weighted by row count.
    df = spark.range(0, 50_000, numPartitions=1).union(
        spark.range(50_000, 100_001, numPartitions=20)
    )
    quantiles_df = curves.estimate_quantiles(
        df.selectExpr("id < 0 AS name", "double(id) AS prediction"), "name"
    )
    ((_, quantiles),) = quantiles_df.collect()
    assert (quantiles[0], quantiles[-1]) == (0, 100_000)
    assert quantiles == pytest.approx(np.linspace(0, 100_000, 1001), abs=25)
    assert re.search(
        r"hashpartitioning\(name#\d+, \w+#\d+", get_executed_plan(quantiles_df)
    )


def test_objectives_depend_on_model_type():
    assert find_objective("anything else", "log_loss").direction == "minimize"
    for model_type, name in (
        ("CLASSIFIER", "log_loss"),
        ("REGRESSOR", "f1_score"),
        ("CLASSIFIER", "typo"),
    ):
        with pytest.raises(ValueError, match="Unknown objective"):
            find_objective(model_type, name)


def test_tier_upper_bounds_are_inclusive(spark):
    tiers = {0.0: 4, 0.25: 4, 0.2500001: 3, 0.5: 3, 0.75: 2, 1.0: 1}
    expected = [(rate, f"Tier_{n}") for rate, n in tiers.items()] + [
        (x, None) for x in (None, math.nan, -0.1, 1.1)
    ]
    rates_df = create_local_df(spark, [row[:1] for row in expected], "rate double")
    assert_same_rows(
        rates_df.withColumn("segment", assign_tier(F.col("rate"))), expected
    )


@pytest.mark.parametrize(
    "knots",
    [
        [(0.5, 0.3)],
        [(0.2, 0.1), (0.4, 0.25), (0.6, 0.25), (0.8, 0.9)],
        [(n / 2001, (n / 2001) ** 2) for n in range(1, 2000)],
    ],
)
def test_interpolation_is_linear_between_knots_and_clamped_outside(spark, knots):
    scores = [n / 20 for n in range(21)]
    result_df = calibration.with_interpolation(
        create_local_df(spark, zip([*scores, None]), "x double"), "y", "x", knots
    )
    assert_same_rows(
        result_df, [*zip(scores, np.interp(scores, *zip(*knots))), (None, None)]
    )


@pytest.mark.parametrize("folder", ["small_dir", "rough_dir", "empty_dir"])
def test_importances_sum_to_one_and_exclude_constant_studies(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    finite_filter = " AND ".join(f"isfinite(params.{name})" for name in HYPERPARAMETERS)
    expected_sql = f"""SELECT study_id, objective, count(*), 1.0::DOUBLE, true, range(1, 10) FROM tuning_trials
                  WHERE trial_state = 'COMPLETE' AND isfinite(score) AND {finite_filter}
                  GROUP BY study_id, objective HAVING count(DISTINCT score) > 1 AND count(DISTINCT params) > 1"""
    by_study = history.parameter_importance(spark, data_dir).groupBy(
        "study_id", "objective", "n"
    )
    totals_df = by_study.agg(
        F.sum("importance"),
        F.min("importance") >= 0,
        F.sort_array(F.collect_list("rank_no")),
    )
    assert_same_rows(totals_df, run_query(data_dir, expected_sql))
