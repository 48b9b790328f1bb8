"""Queries over the stored trials and validation curves of past hyperparameter searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yescast.operators import stopping, trials
from yescast.sources.tables import load_table


def best_trial_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's best completed trial, given its optimization direction, with its main hyperparameters."""
    return trials.best_trials(_load_trials(spark, data_dir)).selectExpr(
        *trials.STUDY,
        "direction",
        "n_trials",
        "n_counted",
        "best.trial_no AS best_trial_no",
        "best.score AS best_score",
        *(
            f"best.params.{name}"
            for name in ("learning_rate", "max_depth", "scale_pos_weight")
        ),
    )


def best_so_far_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trials that set a new best score in their study, each with the trial that superseded it."""
    return trials.record_trials(_load_trials(spark, data_dir))


def parameter_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each hyperparameter and the score, per study."""
    return trials.parameter_correlations(_load_trials(spark, data_dir))


def parameter_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each study's hyperparameters by how much of the score variance they explain."""
    return trials.parameter_importances(_load_trials(spark, data_dir))


def early_stopping_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each trial's early stopping round (patience of 100 boosting rounds) and count the rounds logged after it."""
    return stopping.early_stops(load_table(spark, data_dir, "trial_rounds"))


def median_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first round at which each trial falls below the median of its study's earlier completed trials."""
    return stopping.median_prunes(
        _load_trials(spark, data_dir), load_table(spark, data_dir, "trial_rounds")
    )


def _load_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "tuning_trials")
