"""Scoring job: look up features for the listed channels, predict rates, assign tiers and write ranked results."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yescast.functions.rates import assign_tier
from yescast.models.scorer import Calibration, Scorer
from yescast.models.store import resolve_store_path
from yescast.operators.lookup import filter_by_keys, fan_out_join
from yescast.operators.ordering import with_row_number, sort_rows
from yescast.runtime import reliable_checkpoint, run_concurrently
from yescast.sources import uploads as upload_format
from yescast.sources.datasets import WAREHOUSE, Source
from yescast.sources.files import SharedPath
from yescast.sources.results import write_csv, write_ranked_csv
from yescast.streaming.upkeep import current_features_table

JOIN_KEY = "channel_id"
RESULT_COLUMNS = (JOIN_KEY, "predicted_rate", "segment")

INPUT_KINDS = ("upload_files", "uploads", "list_entries", "all_creators")

RECEIPT_SCHEMA = "upload_id bigint, file_name string, verdict string, result string"

# Adds predicted rates to rows keyed by channel_id, returning one row per matching feature row.
ScoringFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ScoringConfig:
    """Input, feature and model sources for the scoring job, plus a new output directory for the results.

    ``input_kind`` specifies what ``input`` contains: a directory of raw list files, a table of uploaded files, or a
    table of curated list entries. 'all_creators' requires no input. ``features`` may be a directory of current
    features maintained by a streaming job. ``model`` may be a directory of published models, in which case the
    latest one is used.
    """

    features: Source
    model: Source
    output: str
    input: Source | None = None
    input_kind: str = "uploads"
    calibration: Calibration | None = None

    def __post_init__(self) -> None:
        if self.input_kind not in INPUT_KINDS:
            raise ValueError(
                f"Unknown input_kind {self.input_kind!r}; choose from {', '.join(INPUT_KINDS)}"
            )
        if self.input is None and self.input_kind != "all_creators":
            raise ValueError(f"Scoring {self.input_kind} needs an input")

    def load_scorer(self, spark: SparkSession) -> Scorer:
        return Scorer.load(
            spark, resolve_store_path(spark, self.model.path()), self.calibration
        )

    def load_features(self, spark: SparkSession) -> DataFrame:
        if (
            self.features.location != WAREHOUSE
            and (SharedPath(spark, self.features.path()) / "progress").exists()
        ):
            return current_features_table(spark, self.features.path()).read()
        return self.features.load(spark)


def run(
    spark: SparkSession, config: ScoringConfig, carry: Sequence[str] = ()
) -> DataFrame:
    """Score the configured input, write the results as CSV, and return the ranked rows.

    For lists and uploads, the feature columns named in ``carry`` are passed through to the returned rows.
    """
    scorer = config.load_scorer(spark)
    features_df = config.load_features(spark)
    if config.input_kind == "all_creators":
        return score_creators(features_df, scorer, config.output)
    if config.input_kind == "list_entries":
        return score_lists(
            config.input.load(spark), features_df, scorer, config.output, carry
        )
    if config.input_kind == "upload_files":
        uploads_df = upload_format.read_upload_files(spark, config.input.path())
    else:
        uploads_df = config.input.load(spark)
    return score_uploads(
        uploads_df,
        lambda channels_df: score_listed_channels(
            channels_df, features_df, scorer, carry
        ),
        config.output,
    )


def run_with_receipts(spark: SparkSession, config: ScoringConfig) -> DataFrame:
    """Score uploads with ``run`` and join the results to their receipts. Uploads with no results get rank_no 0."""
    ranked_df = run(spark, config)
    return (
        read_receipts(spark, config.output)
        .join(ranked_df, "upload_id", "left")
        .fillna({"rank_no": 0})
    )


def score_uploads(
    uploads_df: DataFrame, score_fn: ScoringFunction, output_dir: str
) -> DataFrame:
    """Score each valid upload and write its ranking to ``output_dir/results``, as a header-only file if empty.

    ``output_dir/receipts`` lists every upload with its file name, its parse status (``verdict``: 'ok' or the failure
    reason) and its result path relative to ``output_dir``.
    """
    keys_col = upload_format.field_values(JOIN_KEY).alias("keys")
    result_path_col = F.expr(
        f"if(verdict = '{upload_format.STATUS_OK}', 'results/upload_id=' || upload_id, NULL) AS result"
    )
    parsed_df = reliable_checkpoint(
        upload_format.parse_csv(uploads_df).select(
            "upload_id", "file_name", "verdict", result_path_col, keys_col
        )
    )
    scored_df, _ = run_concurrently(
        uploads_df.sparkSession,
        lambda: score_fn(
            parsed_df.select("upload_id", F.explode("keys").alias(JOIN_KEY))
        ),
        lambda: write_csv(parsed_df.drop("keys"), f"{output_dir}/receipts"),
    )
    valid_df = parsed_df.filter("result IS NOT NULL")
    return publish_ranking(
        scored_df,
        output_dir,
        ["upload_id"],
        [F.desc("predicted_rate"), F.asc(JOIN_KEY)],
        valid_df,
    )


def read_receipts(spark: SparkSession, *output_dirs: str) -> DataFrame:
    """Read the receipts that ``score_uploads`` wrote to the given output directories."""
    reader = spark.read.schema(RECEIPT_SCHEMA).options(
        header=True, multiLine=True, escape='"'
    )
    return reader.csv([f"{output_dir}/receipts" for output_dir in output_dirs])


def score_lists(
    entries_df: DataFrame,
    features_df: DataFrame,
    scorer: Scorer,
    output_dir: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Score each curated list and write its ranking to ``output_dir/results``, as a header-only file if empty.

    Entries are deduplicated before scoring. The raw rate breaks ties between calibrated rates.
    """
    scored_df = score_listed_channels(
        deduplicate_entries(entries_df), features_df, scorer, carry
    )
    order_by = [F.desc("predicted_rate"), F.desc("raw_rate"), F.asc("entry_id")]
    return publish_ranking(scored_df, output_dir, ["list_id"], order_by, entries_df)


def score_creators(
    features_df: DataFrame, scorer: Scorer, output_dir: str
) -> DataFrame:
    """Score all feature rows with a non-null channel_id and write a single ranking to ``output_dir/results``."""
    scored_df = reliable_checkpoint(
        scorer.rate(features_df.filter(F.col(JOIN_KEY).isNotNull()))
    )
    return publish_ranking(
        scored_df, output_dir, [], [F.desc("predicted_rate"), F.asc(JOIN_KEY)]
    )


def score_listed_channels(
    channels_df: DataFrame,
    features_df: DataFrame,
    scorer: Scorer,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Join each input row to its channel's scored feature rows, adding raw_rate, predicted_rate and segment.

    Only feature rows for channels in ``channels_df`` are scored, once each. They are projected to the join key,
    the scores and the ``carry`` columns before the final join.
    """
    scored_df = scorer.rate(
        filter_by_keys(features_df, JOIN_KEY, channels_df, measure=True),
        [JOIN_KEY, *carry],
    )
    return fan_out_join(reliable_checkpoint(scored_df), channels_df, JOIN_KEY)


def precompute_rates(features_df: DataFrame, scorer: Scorer) -> ScoringFunction:
    """Eagerly score all feature rows and return a lookup function that can be reused across lists."""
    scored_df = reliable_checkpoint(
        scorer.rate(features_df.filter(F.col(JOIN_KEY).isNotNull()))
    )
    return lambda channels_df: fan_out_join(
        filter_by_keys(scored_df, JOIN_KEY, channels_df, measure=True),
        channels_df,
        JOIN_KEY,
    )


def channel_rates(features_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Return one row per channel with its maximum predicted_rate and the corresponding segment."""
    scored_df = scorer.rate(features_df.filter(F.col(JOIN_KEY).isNotNull()))
    max_rate = F.max("predicted_rate")
    return scored_df.groupBy(JOIN_KEY).agg(
        max_rate.alias("predicted_rate"), assign_tier(max_rate).alias("segment")
    )


def deduplicate_entries(entries_df: DataFrame) -> DataFrame:
    """Return distinct (entry_id, list_id, channel_id) rows. Redelivered entries are always exact duplicates."""
    return entries_df.select("entry_id", "list_id", JOIN_KEY).distinct()


def publish_ranking(
    scored_df: DataFrame,
    output_dir: str,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    expected_groups_df: DataFrame | None = None,
) -> DataFrame:
    """Write each group's sorted rows as CSV, and return all rows with their ``rank_no``.

    A file is written for every group in ``expected_groups_df``. The sort scans ``scored_df`` twice, so its scores
    should be checkpointed.
    """
    sorted_df = sort_rows(scored_df, group_by, order_by)
    ranked_df, _ = run_concurrently(
        sorted_df.sparkSession,
        lambda: with_row_number(sorted_df, group_by),
        lambda: write_ranked_csv(
            sorted_df,
            f"{output_dir}/results",
            group_by,
            RESULT_COLUMNS,
            expected_groups_df,
        ),
    )
    return ranked_df
