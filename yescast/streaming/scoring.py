"""Streaming jobs that score incoming rows.

Each job stores its checkpoint and results in one folder and can restart from it without data loss or duplicates.
Jobs that take features and a scorer directly compute the predicted rates once. Jobs that take their paths check
for new versions before every batch.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yescast.functions.values import has_status
from yescast.jobs.scoring import (
    JOIN_KEY,
    ScoringFunction,
    ScoringConfig,
    channel_rates,
    read_receipts,
    score_listed_channels,
    score_uploads,
    precompute_rates,
)
from yescast.models.scorer import Scorer
from yescast.models.store import resolve_store_path
from yescast.runtime import reliable_checkpoint
from yescast.schema import TABLE_SCHEMAS
from yescast.sources.files import SharedPath
from yescast.sources.uploads import read_skipped_files, read_upload_files
from yescast.streaming.merged_table import (
    BATCH_ID,
    MergeSpec,
    MergedTable,
    batch_folder_name,
)
from yescast.streaming.running import deduplicate_stream, start

FILES_PER_BATCH = 1000

_SCORE_SCHEMA = "channel_id string, predicted_rate double, segment string"


def watch_uploads(
    spark: SparkSession, config: ScoringConfig, interval: str | None = None
) -> StreamingQuery:
    """Start the configured scoring job, watching the input folder for raw list files or Parquet upload tables."""
    if config.input_kind == "upload_files":
        uploads_df = read_upload_files(
            spark, config.input.path(), files_per_batch=FILES_PER_BATCH
        )
    elif config.input_kind == "uploads":
        reader = spark.readStream.schema(TABLE_SCHEMAS["list_uploads"]).option(
            "maxFilesPerTrigger", FILES_PER_BATCH
        )
        uploads_df = reader.parquet(config.input.path())
    else:
        raise ValueError(f"Only uploads can be watched, not {config.input_kind}")
    return start_live_scoring(uploads_df, config, interval)


def live_scores_table(spark: SparkSession, folder: str) -> MergedTable:
    """Return the table of ranked upload scores, including the model and feature version used for each row."""
    provenance = "channel_id string, model_id bigint, refreshed_at timestamp_ntz"
    schema = f"upload_id bigint, rank_no bigint, {provenance}, predicted_rate double, segment string"
    return MergedTable(spark, folder, schema)


def start_live_scoring(
    uploads_df: DataFrame, config: ScoringConfig, interval: str | None = None
) -> StreamingQuery:
    """Score each incoming upload once, using the latest features and model at the configured paths.

    Spark's file source does not detect hidden raw files, so they are added to the next batch that other files trigger.
    """
    spark = uploads_df.sparkSession
    load_scorer = lru_cache(maxsize=1)(
        lambda store_path: Scorer.load(spark, store_path, config.calibration)
    )

    def score_channels(channels_df: DataFrame) -> DataFrame:
        scorer = load_scorer(resolve_store_path(spark, config.model.path()))
        features_df = config.load_features(spark)
        refreshed_at = (
            F.col("refreshed_at")
            if "refreshed_at" in features_df.columns
            else F.lit(None)
        )
        features_df = features_df.withColumn(
            "refreshed_at", refreshed_at.cast("timestamp_ntz")
        )
        scored_df = score_listed_channels(
            channels_df, features_df, scorer, ["refreshed_at"]
        )
        return scored_df.withColumn(
            "model_id", F.lit(scorer.model.model_id).cast("bigint")
        )

    def add_skipped_files(batch_df: DataFrame) -> DataFrame:
        if config.input_kind != "upload_files":
            return batch_df
        results_path = SharedPath(spark, config.output) / "files"
        receipts_df = read_receipts(
            spark, *((results_path / name).uri for name in results_path.names())
        )
        return batch_df.union(
            read_skipped_files(spark, config.input.path(), receipts_df)
        )

    score_batch = _make_batch_scorer(
        live_scores_table(spark, config.output), score_channels, config.output
    )
    return start(
        uploads_df,
        lambda batch_df, batch_id: score_batch(add_skipped_files(batch_df), batch_id),
        config.output,
        interval,
    )


def upload_scores_table(spark: SparkSession, folder: str) -> MergedTable:
    """Return the table of ranked rows for all scored uploads."""
    return MergedTable(
        spark, folder, f"upload_id bigint, rank_no bigint, {_SCORE_SCHEMA}"
    )


def start_scoring_uploads(
    uploads_df: DataFrame,
    features_df: DataFrame,
    scorer: Scorer,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each incoming upload once, writing each batch's CSV results and receipts under ``folder/files``."""
    table = upload_scores_table(features_df.sparkSession, folder)
    return start(
        uploads_df,
        _make_batch_scorer(table, precompute_rates(features_df, scorer), folder),
        folder,
        interval,
    )


def _make_batch_scorer(
    table: MergedTable, score_fn: ScoringFunction, folder: str
) -> Callable[[DataFrame, int], None]:
    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        results_path = (
            SharedPath(batch_df.sparkSession, folder)
            / "files"
            / batch_folder_name(batch_id)
        )
        if not results_path.exists():
            # After a crash, the output files must match the committed rates, even if the model has since changed.
            committed_df = table.batch(batch_id)
            batch_score_fn = (
                (lambda _: committed_df.drop("rank_no")) if committed_df else score_fn
            )
            with results_path.written_whole() as staging_uri:
                table.upsert(
                    score_uploads(batch_df, batch_score_fn, staging_uri), batch_id
                )

    return score_batch


def entry_scores_table(spark: SparkSession, folder: str) -> MergedTable:
    """Return the entry scores table, with one row per list entry and matching channel feature row."""
    return MergedTable(
        spark, folder, f"entry_id bigint, list_id bigint, {_SCORE_SCHEMA}"
    )


def start_entry_scoring_stream(
    entries_df: DataFrame,
    features_df: DataFrame,
    scorer: Scorer,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate incoming list entries and append their scores to the entry scores table."""
    table = entry_scores_table(features_df.sparkSession, folder)
    score_fn = precompute_rates(features_df, scorer)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(score_fn(reliable_checkpoint(batch_df)), batch_id)

    return start(
        deduplicate_stream(entries_df.select("entry_id", "list_id", JOIN_KEY)),
        score_batch,
        folder,
        interval,
    )


def daily_tiers_table(spark: SparkSession, folder: str) -> MergedTable:
    """Return the table of totals per day and tier. Each batch writes increments that are summed on merge."""
    schema = "invite_date date, segment string, n_invitations bigint, expected_accepts double"
    return MergedTable(
        spark,
        folder,
        schema,
        MergeSpec(["invite_date", "segment"], _aggregate_daily_tiers),
    )


def start_daily_tier_counts_stream(
    log_df: DataFrame,
    features_df: DataFrame,
    scorer: Scorer,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate the sponsorship log into running totals of invitations and expected acceptances per day and tier."""
    table = daily_tiers_table(features_df.sparkSession, folder)
    rates_df = reliable_checkpoint(channel_rates(features_df, scorer))
    invitations_df = log_df.filter(
        has_status("invited") & F.col("status_at").isNotNull()
    ).select("application_id", JOIN_KEY, "status_at")

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by channel and day so that high-volume channels do not skew the join.
        channel_counts_df = batch_df.groupBy(
            JOIN_KEY, F.col("status_at").cast("date").alias("invite_date")
        ).count()
        tier_groups = channel_counts_df.join(rates_df, JOIN_KEY, "left").groupBy(
            "invite_date", "segment"
        )
        sum_exprs = F.expr("sum(count) AS n_invitations"), F.expr(
            "sum(count * predicted_rate) AS expected_accepts"
        )
        table.upsert(tier_groups.agg(*sum_exprs), batch_id)

    return start(deduplicate_stream(invitations_df), upsert_counts, folder, interval)


def _aggregate_daily_tiers(rows: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in ("n_invitations", "expected_accepts")
    )
    return rows.groupBy("invite_date", "segment").agg(
        *sum_exprs, F.max(BATCH_ID).alias(BATCH_ID)
    )
