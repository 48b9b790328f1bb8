"""Streaming jobs that maintain the creator feature, best trial, model quality and load profile tables.

Each job stores its checkpoint and table in one folder and can restart from it without data loss or duplicates.
Results are independent of batch boundaries and arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yescast.functions.metrics import metric_columns, confusion_aggregates
from yescast.operators.columns import nan_to_null
from yescast.operators.curves import filter_valid_predictions
from yescast.operators.profile import profile_empty_values
from yescast.operators.selection import QualityGate
from yescast.operators.trials import STUDY, is_counted, standing
from yescast.schema import TABLE_SCHEMAS
from yescast.streaming.merged_table import (
    BATCH_ID,
    MergeSpec,
    MergedTable,
    max_row_per_key,
)
from yescast.streaming.running import start

_get_latest_features = max_row_per_key(["channel_id"], "refreshed_at")


def current_features_table(spark: SparkSession, folder: str) -> MergedTable:
    """Return the table holding the latest feature row per channel, ready for scoring."""
    return MergedTable(
        spark, folder, TABLE_SCHEMAS["creator_features"], _get_latest_features
    )


def start_feature_upsert_stream(
    features_df: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest feature row per channel, breaking ties by the greatest values in column order."""
    return start(
        features_df,
        lambda batch_df, batch_id: upsert_features(batch_df, folder, batch_id),
        folder,
        interval,
    )


def upsert_features(features_df: DataFrame, folder: str, batch_id: int) -> None:
    """Upsert a single micro-batch for ``start_feature_upsert_stream``."""
    valid_df = nan_to_null(features_df).filter("channel_id IS NOT NULL")
    current_features_table(features_df.sparkSession, folder).upsert(
        _get_latest_features.reduce(valid_df), batch_id
    )


def best_trials_table(spark: SparkSession, folder: str) -> MergedTable:
    """Return the table holding the best trial per study. A stored trial is replaced only by a better one."""
    schema = "study_id bigint, objective string, n_counted bigint, trial_id bigint, trial_no int, score double"
    return MergedTable(
        spark, folder, schema, MergeSpec(STUDY, _select_best_trial_per_study)
    )


def start_best_trials_stream(
    trials_df: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Track the best trial and the number of eligible trials for each study."""
    table = best_trials_table(trials_df.sparkSession, folder)
    eligible_df = trials_df.filter(is_counted()).selectExpr(
        *STUDY, "1L AS n_counted", "trial_id", "trial_no", "score"
    )
    return start(
        eligible_df,
        lambda batch_df, batch_id: table.upsert(
            _select_best_trial_per_study(batch_df), batch_id
        ),
        folder,
        interval,
    )


def classifier_scores_table(spark: SparkSession, folder: str) -> MergedTable:
    """Return the table holding each candidate's latest metrics from the streaming aggregation."""
    schema = (
        "candidate_id bigint, tp bigint, fp bigint, fn bigint, tn bigint, "
        "precision double, recall double, f_beta double, passes_gate boolean"
    )
    return MergedTable(
        spark, folder, schema, max_row_per_key(["candidate_id"], BATCH_ID)
    )


def start_classifier_evaluation_stream(
    predictions_df: DataFrame,
    quality_gate: QualityGate,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Track each candidate's confusion matrix and metrics, and whether it exceeds the precision threshold."""
    metrics_df = (
        filter_valid_predictions(predictions_df)
        .groupBy("candidate_id")
        .agg(*confusion_aggregates())
        .select(
            "candidate_id",
            "tp",
            "fp",
            *metric_columns("fn", "tn", "precision", "recall", "f_beta"),
        )
        .withColumn("passes_gate", F.col("precision") > quality_gate.precision)
    )
    return start(
        metrics_df,
        classifier_scores_table(predictions_df.sparkSession, folder).upsert,
        folder,
        interval,
        "update",
    )


def load_profile_table(spark: SparkSession, folder: str) -> MergedTable:
    """Return the table holding the latest profile per load date and column from the streaming aggregation."""
    schema = "load_date date, column_name string, n bigint, n_empty bigint, is_mostly_empty boolean"
    return MergedTable(
        spark, folder, schema, max_row_per_key(["load_date", "column_name"], BATCH_ID)
    )


def start_load_profiling_stream(
    log_df: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Track empty-value counts for every column by load date."""
    dated_log_df = log_df.withColumn("load_date", F.col("loaded_at").cast("date")).drop(
        "loaded_at"
    )
    table = load_profile_table(log_df.sparkSession, folder)
    return start(
        profile_empty_values(dated_log_df, ["load_date"]),
        table.upsert,
        folder,
        interval,
        "update",
    )


def _select_best_trial_per_study(rows: DataFrame) -> DataFrame:
    trial_cols = [name for name in rows.columns if name not in (*STUDY, "n_counted")]
    studies_df = rows.groupBy(*STUDY).agg(
        F.sum("n_counted").alias("n_counted"),
        F.max(standing(*trial_cols)).alias("best"),
    )
    return studies_df.select(
        *STUDY, "n_counted", *(f"best.{name}" for name in trial_cols)
    )
