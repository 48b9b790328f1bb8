"""Scoring, tier assignment and ranking with the stored models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yescast.functions.rates import TIER_UPPER_BOUNDS, predict_label, assign_tier
from yescast.functions.values import has_status
from yescast.jobs import scoring
from yescast.jobs.scoring import JOIN_KEY
from yescast.models.fitting import with_isotonic_knots
from yescast.models.scorer import CALIBRATED_CLASSIFIER, ISOTONIC, Calibration, Scorer
from yescast.models.store import ModelStore, publish_models
from yescast.models.trees import with_scores
from yescast.operators.lookup import skew_safe_join
from yescast.operators.ordering import top_n_per_group
from yescast.operators.preparation import FeatureRecipe, training_rows
from yescast.runtime import reliable_checkpoint, unique_shared_path
from yescast.schema import CLASSIFIER
from yescast.sources.datasets import LOCAL, Source
from yescast.sources.tables import load_table, get_table_path

SHORTLIST_LENGTH = 20


def score_uploads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each uploaded list with the served model and write its ranked results as CSV."""
    config = scoring.ScoringConfig(
        input=Source(LOCAL, get_table_path(data_dir, "list_uploads")),
        features=Source(LOCAL, get_table_path(data_dir, "creator_features")),
        model=Source(LOCAL, data_dir),
        output=unique_shared_path(spark, "scored_uploads"),
    )
    return scoring.run(spark, config).select(
        "upload_id", "rank_no", *scoring.RESULT_COLUMNS
    )


def score_lists_isotonic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the curated lists with the served model's isotonic calibration, and write each as CSV."""
    ranked = scoring.score_lists(
        load_table(spark, data_dir, "list_entries"),
        load_table(spark, data_dir, "creator_features"),
        Scorer.load(spark, data_dir, Calibration(ISOTONIC)),
        unique_shared_path(spark, "scored_lists"),
    )
    return ranked.select(
        "list_id",
        "rank_no",
        "entry_id",
        JOIN_KEY,
        "raw_rate",
        "predicted_rate",
        "segment",
    )


def score_all_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all creators from most to least likely to accept, and write the ranking as CSV."""
    features = load_table(spark, data_dir, "creator_features")
    ranked = scoring.score_creators(
        features,
        Scorer.load(spark, data_dir),
        unique_shared_path(spark, "scored_creators"),
    )
    predicted_accept = predict_label(F.col("predicted_rate")).alias("predicted_accept")
    return ranked.select(
        "rank_no", JOIN_KEY, "predicted_rate", predicted_accept, "segment"
    )


def score_calibrated_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each creator with the stored calibrated classifier and include the served model's uncalibrated rate."""
    features = load_table(spark, data_dir, "creator_features").filter(
        F.col(JOIN_KEY).isNotNull()
    )
    return Scorer.load(spark, data_dir, Calibration(CALIBRATED_CLASSIFIER)).rate(
        features
    )


def recalibrate_served_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the served model's isotonic calibration on current invitations, then publish the model and score with it.

    Acceptance rates drift, so recalibration is needed more often than retraining.
    Returns one row per feature row with a non-null channel ID.
    """
    recipe = FeatureRecipe()
    labelled_df = training_rows(load_table(spark, data_dir, "invitations"), recipe)
    model = with_isotonic_knots(
        Scorer.load(spark, data_dir).model, labelled_df, recipe.label
    )
    published_path = publish_models(
        spark, [model], unique_shared_path(spark, "models"), "recalibrated_model"
    )
    features = load_table(spark, data_dir, "creator_features").filter(
        F.col(JOIN_KEY).isNotNull()
    )
    return Scorer.load(spark, published_path, Calibration(ISOTONIC)).rate(features)


def campaign_shortlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's top 20 channels by predicted acceptance rate."""
    campaign_channels = (
        load_table(spark, data_dir, "sponsorships")
        .select("campaign_id", JOIN_KEY)
        .dropna()
        .distinct()
    )
    scored_df = reliable_checkpoint(
        skew_safe_join(
            campaign_channels, _score_channels(spark, data_dir), JOIN_KEY, "inner"
        )
    )
    shortlists = top_n_per_group(
        scored_df,
        ["campaign_id"],
        [F.desc("predicted_rate"), F.asc(JOIN_KEY)],
        SHORTLIST_LENGTH,
    )
    scored_counts = scored_df.groupBy("campaign_id").agg(F.count("*").alias("n_scored"))
    return shortlists.join(scored_counts, "campaign_id").select(
        "campaign_id", "rank_no", *scoring.RESULT_COLUMNS, "n_scored"
    )


def campaign_tier_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and actual acceptances per campaign and tier; channels without features have a null tier."""
    keys = ["application_id", "campaign_id", JOIN_KEY]
    sponsorships = load_table(spark, data_dir, "sponsorships").dropna(subset=keys)
    invitations = sponsorships.groupBy(*keys).agg(
        F.bool_or(has_status("accepted")).alias("is_accepted")
    )
    return (
        skew_safe_join(invitations, _score_channels(spark, data_dir), JOIN_KEY)
        .groupBy("campaign_id", "segment")
        .agg(
            F.expr("count(*) AS n_invitations"),
            F.expr("count_if(is_accepted) AS n_accepted"),
            F.expr("sum(predicted_rate) AS expected_accepts"),
        )
    )


def list_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel count per tier and the expected acceptances for each curated list."""
    list_channels = (
        load_table(spark, data_dir, "list_entries")
        .select("list_id", JOIN_KEY)
        .distinct()
    )
    return (
        skew_safe_join(list_channels, _score_channels(spark, data_dir), JOIN_KEY)
        .groupBy("list_id")
        .agg(
            F.expr("count(channel_id) AS n_channels"),
            *(
                F.expr(f"count_if(segment = '{tier}') AS n_{tier.lower()}")
                for tier in sorted(TIER_UPPER_BOUNDS)
            ),
            F.expr("count(channel_id) - count(predicted_rate) AS n_unscored"),
            F.expr("coalesce(sum(predicted_rate), 0) AS expected_accepts"),
        )
    )


def compare_model_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute creator tier transitions from each older classifier to the served model in a single scan."""
    store = ModelStore(spark, data_dir)
    features = load_table(spark, data_dir, "creator_features")
    models = store.load(*store.of_kind(CLASSIFIER))
    rate_pairs = with_scores(features, models, "rates").select(
        F.element_at("rates", -1).alias("new_rate"),
        F.posexplode(F.slice("rates", 1, len(models) - 1)).alias(
            "model_no", "old_rate"
        ),
    )
    return rate_pairs.groupBy(
        F.lit([model.model_id for model in models])[F.col("model_no")]
        .cast("bigint")
        .alias("old_model_id"),
        assign_tier(F.col("old_rate")).alias("old_segment"),
        assign_tier(F.col("new_rate")).alias("new_segment"),
    ).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("avg(old_rate) AS mean_old_rate"),
        F.expr("avg(new_rate) AS mean_new_rate"),
    )


def _score_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.channel_rates(
        load_table(spark, data_dir, "creator_features"), Scorer.load(spark, data_dir)
    )
