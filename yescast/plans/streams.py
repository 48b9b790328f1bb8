"""Streaming jobs that replay a stored table in micro-batches and return the final output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yescast.jobs import scoring as scoring_job
from yescast.models.scorer import Scorer
from yescast.operators.selection import QualityGate
from yescast.runtime import unique_shared_path
from yescast.sources.datasets import LOCAL, Source
from yescast.sources.tables import load_table, get_table_path
from yescast.streaming import scoring, upkeep
from yescast.streaming.replay import TableReplay


def stream_score_uploads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming upload exactly once, stopping and restarting the query before the final uploads."""
    replay = _replay_table(spark, data_dir, "list_uploads")
    output_dir = unique_shared_path(spark, "upload_scores")
    features, scorer = _load_features_and_scorer(spark, data_dir)
    scoring.start_scoring_uploads(
        replay.deliver(2), features, scorer, output_dir
    ).awaitTermination()
    scoring.start_scoring_uploads(
        replay.deliver(), features, scorer, output_dir
    ).awaitTermination()
    return scoring.upload_scores_table(spark, output_dir).read()


def stream_score_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score channels as they are added to curated lists, deduplicating redelivered entries."""
    entries = _replay_table(spark, data_dir, "list_entries").deliver()
    output_dir = unique_shared_path(spark, "entry_scores")
    scoring.start_entry_scoring_stream(
        entries, *_load_features_and_scorer(spark, data_dir), output_dir
    ).awaitTermination()
    return scoring.entry_scores_table(spark, output_dir).read()


def stream_daily_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invitations and expected acceptances by day and tier, including all late-arriving rows."""
    sponsorships = _replay_table(spark, data_dir, "sponsorships").deliver()
    output_dir = unique_shared_path(spark, "daily_tiers")
    scoring.start_daily_tier_counts_stream(
        sponsorships, *_load_features_and_scorer(spark, data_dir), output_dir
    ).awaitTermination()
    return scoring.daily_tiers_table(spark, output_dir).read()


def stream_best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the best trial of each tuning study as results arrive."""
    trials = _replay_table(spark, data_dir, "tuning_trials").deliver()
    output_dir = unique_shared_path(spark, "best_trials")
    upkeep.start_best_trials_stream(trials, output_dir).awaitTermination()
    return upkeep.best_trials_table(spark, output_dir).read()


def stream_current_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each channel's latest row into the feature table used for scoring."""
    features = _replay_table(spark, data_dir, "creator_features").deliver()
    output_dir = unique_shared_path(spark, "current_features")
    upkeep.start_feature_upsert_stream(features, output_dir).awaitTermination()
    return upkeep.current_features_table(spark, output_dir).read()


def score_current_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming rows into the current feature table, then use it to score the curated lists."""
    features = _replay_table(spark, data_dir, "creator_features").deliver()
    features_dir = unique_shared_path(spark, "current_features")
    upkeep.start_feature_upsert_stream(features, features_dir).awaitTermination()
    config = scoring_job.ScoringConfig(
        input=Source(LOCAL, get_table_path(data_dir, "list_entries")),
        input_kind="list_entries",
        features=Source(LOCAL, features_dir),
        model=Source(LOCAL, data_dir),
        output=unique_shared_path(spark, "scored_lists"),
    )
    ranked = scoring_job.run(spark, config, carry=["refreshed_at"])
    return ranked.select(
        "list_id",
        "rank_no",
        "entry_id",
        "channel_id",
        "refreshed_at",
        "predicted_rate",
        "segment",
    )


def stream_classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each candidate's precision, recall and quality gate result as labelled predictions arrive."""
    predictions = _replay_table(spark, data_dir, "holdout_predictions").deliver()
    output_dir = unique_shared_path(spark, "scores")
    upkeep.start_classifier_evaluation_stream(
        predictions, QualityGate(), output_dir
    ).awaitTermination()
    return upkeep.classifier_scores_table(spark, output_dir).read()


def stream_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile empty values in each daily load of the sponsorship log."""
    sponsorships = _replay_table(spark, data_dir, "sponsorships").deliver()
    output_dir = unique_shared_path(spark, "load_profile")
    upkeep.start_load_profiling_stream(sponsorships, output_dir).awaitTermination()
    return upkeep.load_profile_table(spark, output_dir).read()


def _replay_table(spark: SparkSession, data_dir: str, table: str) -> TableReplay:
    return TableReplay(load_table(spark, data_dir, table))


def _load_features_and_scorer(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Scorer]:
    return load_table(spark, data_dir, "creator_features"), Scorer.load(spark, data_dir)
