"""Evaluation of candidate and stored models, calibration, and model selection for publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yescast.functions.metrics import (
    CLASSIFIER_OBJECTIVES,
    REGRESSOR_OBJECTIVES,
    find_objective,
    metric_columns,
    confusion_aggregates,
)
from yescast.functions.rates import assign_tier
from yescast.functions.values import nan_to_null
from yescast.jobs.monitoring import compute_monthly_metrics
from yescast.models.store import ModelStore
from yescast.models.validation import Stages, validate
from yescast.operators import curves
from yescast.operators.calibration import fit_isotonic, fit_sigmoid
from yescast.operators.categories import top_values, with_buckets
from yescast.operators.columns import union_by_name
from yescast.operators.lookup import skew_safe_join
from yescast.operators.ordering import with_rank
from yescast.operators.preparation import FeatureRecipe, training_rows
from yescast.operators.selection import QualityGate, score_objectives, select_models
from yescast.runtime import reliable_checkpoint, unique_shared_path, ensure_parallelism
from yescast.schema import CLASSIFIER
from yescast.sources.tables import load_table, store, get_table_path

CANDIDATE_KEYS = ("candidate_id",)

# Prefer a smaller model if its average precision is within this tolerance of the best.
CUT_TOLERANCE = 1e-9


def assign_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each holdout prediction a tier and a rank within its candidate, with missing predictions last."""
    rates_df = load_table(spark, data_dir, "holdout_predictions").select(
        *CANDIDATE_KEYS,
        "application_id",
        nan_to_null(F.col("prediction")).alias("predicted_rate"),
    )
    ranked_df = with_rank(
        rates_df,
        CANDIDATE_KEYS,
        [F.desc_nulls_last("predicted_rate"), F.asc("application_id")],
    )
    segment = assign_tier(F.col("predicted_rate")).alias("segment")
    return ranked_df.select(
        *CANDIDATE_KEYS, "rank_no", "application_id", "predicted_rate", segment
    )


def classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's confusion matrix, precision, recall and F2 on hard labels."""
    metric_cols = metric_columns("fn", "tn", "precision", "recall", "f_beta")
    return _aggregate_by_candidate(spark, data_dir).select(
        *CANDIDATE_KEYS, "tp", "fp", *metric_cols
    )


def regressor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's RMSE, R2 and log loss."""
    return _aggregate_by_candidate(spark, data_dir).select(
        *CANDIDATE_KEYS, "n", *metric_columns("rmse", "r2", "log_loss")
    )


def objective_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candidate on every objective its model type supports, including the optimization direction."""
    return score_objectives(
        _load_labelled_predictions(spark, data_dir),
        load_table(spark, data_dir, "candidate_models"),
        for_classifiers=[objective.name for objective in CLASSIFIER_OBJECTIVES],
        for_regressors=[objective.name for objective in REGRESSOR_OBJECTIVES],
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's exact average precision, using every distinct prediction as a threshold."""
    ranking_df = curves.ranking_aggregates(
        _load_labelled_predictions(spark, data_dir), CANDIDATE_KEYS
    )
    return ranking_df.select(
        *CANDIDATE_KEYS,
        "n",
        "n_accepts",
        "n_thresholds",
        *metric_columns("average_precision"),
    )


def average_precision_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate's average precision to within 0.01, without sorting its predictions."""
    return curves.estimate_average_precision(
        _load_labelled_predictions(spark, data_dir), CANDIDATE_KEYS
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's precision and recall, using every distinct prediction as a threshold."""
    counts_df = curves.threshold_counts(
        _load_labelled_predictions(spark, data_dir), CANDIDATE_KEYS
    )
    threshold = F.col("prediction").alias("threshold")
    return counts_df.select(
        *CANDIDATE_KEYS, threshold, "tp", "fp", *metric_columns("precision", "recall")
    )


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the optimal decision threshold for each candidate and F-score objective."""
    objectives = [
        find_objective(CLASSIFIER, name)
        for name in ("precision_score", "f1_score", "recall_score")
    ]
    return curves.best_thresholds(
        _load_labelled_predictions(spark, data_dir), CANDIDATE_KEYS, objectives
    )


def scores_by_country_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's metrics by country bucket: each of the ten most frequent, all others, and unknown."""
    invitations_df = load_table(spark, data_dir, "invitations")
    countries_df = invitations_df.groupBy("application_id").agg(
        F.min("country").alias("country")
    )
    buckets_df = with_buckets(
        countries_df, top_values(invitations_df, {"country": 10}), ["country"]
    )
    return (
        skew_safe_join(
            _load_labelled_predictions(spark, data_dir), buckets_df, "application_id"
        )
        .groupBy(*CANDIDATE_KEYS, "country_bucket")
        .agg(*confusion_aggregates())
        .select(
            *CANDIDATE_KEYS,
            "country_bucket",
            "n",
            "n_accepts",
            *metric_columns("precision", "recall", "rmse"),
        )
    )


def tier_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean prediction with the observed rate per candidate and tier. A gap indicates miscalibration."""
    return (
        _load_labelled_predictions(spark, data_dir)
        .groupBy(*CANDIDATE_KEYS, assign_tier(F.col("prediction")).alias("segment"))
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(is_accept) AS n_accepts"),
            F.expr("avg(prediction) AS mean_prediction"),
            F.expr("avg(is_accept) AS observed_rate"),
        )
    )


def select_and_publish_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the candidates in each training run that pass the quality gates, and assign artifact names for publishing."""
    scores_df = _aggregate_by_candidate(spark, data_dir).select(
        *CANDIDATE_KEYS, *metric_columns("precision", "r2", "log_loss")
    )
    candidates_df = load_table(spark, data_dir, "candidate_models").join(
        scores_df, "candidate_id", "left"
    )
    return select_models(candidates_df, QualityGate()).selectExpr(
        *CANDIDATE_KEYS,
        "run_id",
        f"if(model_type = '{CLASSIFIER}', precision, NULL) AS precision",
        *(
            f"if(model_type = '{CLASSIFIER}', NULL, {name}) AS {name}"
            for name in ("r2", "log_loss")
        ),
        "selected",
        "artifact_name",
        "run_failed",
    )


def fit_isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibration per candidate and save its steps in the format used for scoring."""
    steps_df = fit_isotonic(_load_labelled_predictions(spark, data_dir), CANDIDATE_KEYS)
    return store(
        steps_df,
        get_table_path(unique_shared_path(spark, "calibration"), "isotonic_steps"),
    )


def fit_sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a maximum-likelihood sigmoid calibration per candidate, returning null where no solution exists."""
    return fit_sigmoid(_load_labelled_predictions(spark, data_dir), CANDIDATE_KEYS)


def backtest_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every stored model on the labelled invitations."""
    model_store = ModelStore(spark, data_dir)
    results = []
    for models in model_store.load_in_groups(model_store.listed):
        scores_df = _validate_on_invitations(
            spark, data_dir, [Stages(model, len(model.trees)) for model in models]
        )
        model_id = F.lit([model.model_id for model in models])[F.col("model_no")].cast(
            "bigint"
        )
        results.append(reliable_checkpoint(scores_df.withColumn("model_id", model_id)))
    return union_by_name(results).select(
        "model_id", "n", "precision", "recall", "rmse", "log_loss", "average_precision"
    )


def monitor_served_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's monthly metrics on the invitations sent while it was being served."""
    invitations_df, sponsorships_df = (
        load_table(spark, data_dir, name) for name in ("invitations", "sponsorships")
    )
    return compute_monthly_metrics(
        invitations_df, sponsorships_df, ModelStore(spark, data_dir), QualityGate()
    )


def staged_validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the served model on the invitations after each tree, and flag the best number of trees."""
    model_store = ModelStore(spark, data_dir)
    (served_model,) = model_store.load(model_store.served())
    curve_df = _validate_on_invitations(spark, data_dir, [Stages(served_model, 1)])
    model_window = Window.partitionBy("model_no")
    gap_to_best = F.max("average_precision").over(model_window) - F.col(
        "average_precision"
    )
    best_n_trees = F.min(
        F.when(F.col("shortfall") <= CUT_TOLERANCE, F.col("n_trees"))
    ).over(model_window)
    return curve_df.withColumn("shortfall", gap_to_best).select(
        "n_trees",
        "average_precision",
        "log_loss",
        (F.col("n_trees") == best_n_trees).alias("is_best"),
    )


def _load_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.filter_valid_predictions(
        load_table(spark, data_dir, "holdout_predictions")
    )


def _aggregate_by_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _load_labelled_predictions(spark, data_dir)
        .groupBy(*CANDIDATE_KEYS)
        .agg(*confusion_aggregates())
    )


def _validate_on_invitations(
    spark: SparkSession, data_dir: str, stages: list[Stages]
) -> DataFrame:
    labelled_df = training_rows(
        load_table(spark, data_dir, "invitations"), FeatureRecipe()
    )
    return validate(
        ensure_parallelism(labelled_df.withColumnRenamed("is_accept", "label")),
        labelled_df.count(),
        stages,
    )
