"""Monitoring job: evaluate each classifier on the invitations sent while it was in production."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yescast.functions.metrics import metric_columns, confusion_aggregates
from yescast.functions.values import has_status
from yescast.models.store import ModelStore
from yescast.models.trees import score_with_selected_model
from yescast.operators.columns import union_by_name
from yescast.operators.cuts import with_bin_index
from yescast.operators.lookup import skew_safe_join
from yescast.operators.selection import QualityGate
from yescast.runtime import reliable_checkpoint, create_local_df
from yescast.schema import CLASSIFIER
from yescast.sources.datasets import Source
from yescast.sources.results import write_csv


@dataclass(frozen=True)
class MonitoringConfig:
    """Sources for invitations, their status log and all deployed models, plus a new output directory for the report."""

    invitations: Source
    sponsorships: Source
    models: Source
    output: str
    gate: QualityGate = field(default_factory=QualityGate)


def run(spark: SparkSession, config: MonitoringConfig) -> DataFrame:
    """Write monthly metrics as CSV, print the latest months that fail the quality gate, and return the full report."""
    invitations_df = config.invitations.load(spark)
    status_log_df = config.sponsorships.load(spark)
    report_df = compute_monthly_metrics(
        invitations_df,
        status_log_df,
        ModelStore(spark, config.models.path()),
        config.gate,
    )
    write_csv(report_df.orderBy("invite_month", "model_id"), config.output)
    report_df.filter("NOT passes_gate").orderBy(F.desc("invite_month")).show()
    return report_df


def compute_monthly_metrics(
    invitations_df: DataFrame,
    status_log_df: DataFrame,
    store: ModelStore,
    quality_gate: QualityGate,
) -> DataFrame:
    """Compute n, n_accepts, expected_accepts, precision, recall and passes_gate per model_id and invite_month.

    Each accepted or declined invitation is scored once, by the latest classifier as of its send time (its earliest
    'invited' event in the status log). Invitations with no send time or no matching model are counted under a null
    model_id and are not evaluated.
    """
    classifiers = store.of_kind(CLASSIFIER)
    sent_at_df = (
        status_log_df.filter(has_status("invited"))
        .groupBy("application_id")
        .agg(F.min("status_at").alias("sent_at"))
    )
    labeled_df = skew_safe_join(
        invitations_df.filter("is_accept IN (0, 1)"), sent_at_df, "application_id"
    )
    model_timestamps = [([store.saved_at[model.model_id] for model in classifiers],)]
    model_timestamps = create_local_df(
        status_log_df.sparkSession, model_timestamps, "saved_at array<timestamp_ntz>"
    ).scalar()
    labeled_df = with_bin_index(
        labeled_df, "n_saved", F.col("sent_at"), model_timestamps, len(classifiers)
    )

    aggregate_dfs, offset = [], 0
    for models in store.load_in_groups(classifiers):
        batch_df = labeled_df.filter(
            F.col("n_saved").between(offset + 1 if offset else 0, offset + len(models))
        )
        model_index = F.col("n_saved") - offset - 1
        scored_df = batch_df.select(
            F.get(F.lit([model.model_id for model in models]), model_index)
            .cast("bigint")
            .alias("model_id"),
            F.trunc(F.col("sent_at").cast("date"), "month").alias("invite_month"),
            "is_accept",
            score_with_selected_model(batch_df, models, model_index).alias(
                "prediction"
            ),
        )
        monthly_groups = scored_df.groupBy("model_id", "invite_month")
        aggregate_dfs.append(
            reliable_checkpoint(
                monthly_groups.agg(
                    *confusion_aggregates(),
                    F.sum("prediction").alias("expected_accepts"),
                )
            )
        )
        offset += len(models)

    base_columns = ("model_id", "invite_month", "n", "n_accepts", "expected_accepts")
    masked_metrics = {
        name: F.when(F.col("model_id").isNotNull(), F.col(name))
        for name in ("precision", "recall")
    }
    report_df = (
        union_by_name(aggregate_dfs)
        .select(*base_columns, *metric_columns(*masked_metrics))
        .withColumns(masked_metrics)
    )
    return report_df.withColumn(
        "passes_gate", F.col("precision") > quality_gate.precision
    )
