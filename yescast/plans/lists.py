"""Parsing, validation and feature lookup for uploaded and curated channel lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yescast.jobs.scoring import JOIN_KEY, deduplicate_entries
from yescast.operators.columns import union_by_name, nan_to_null
from yescast.operators.lookup import skew_safe_join, filter_by_keys, merge
from yescast.sources import uploads
from yescast.sources.tables import load_table


def parse_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid upload into one row per record and header column."""
    return uploads.explode_fields(_load_parsed_uploads(spark, data_dir))


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's validation status (ok or the failure reason) with its record and channel counts."""
    keys = _load_parsed_uploads(spark, data_dir).select(
        "upload_id", "verdict", uploads.field_values(JOIN_KEY).alias("keys")
    )
    return keys.selectExpr(
        "upload_id",
        "verdict",
        "bigint(array_size(keys)) AS n_records",
        "bigint(array_size(keys) - array_size(array_compact(keys))) AS n_without_id",
        "bigint(array_size(array_distinct(array_compact(keys)))) AS n_channels",
    )


def stack_scoring_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all uploaded records and curated list entries by column name."""
    fields = (JOIN_KEY, "country", "note")
    records = uploads.explode_records(_load_parsed_uploads(spark, data_dir), *fields)
    entries = load_table(spark, data_dir, "list_entries")
    return union_by_name(
        [
            records.selectExpr("'upload' AS origin", "upload_id AS origin_id", *fields),
            entries.selectExpr("'list' AS origin", "list_id AS origin_id", *fields),
        ]
    )


def lookup_listed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows of channels that appear on any curated list."""
    features = nan_to_null(load_table(spark, data_dir, "creator_features"))
    return filter_by_keys(
        features, JOIN_KEY, load_table(spark, data_dir, "list_entries")
    )


def join_list_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join list entries to creator features by channel; the list's ``country`` column becomes ``country_x``."""
    features = nan_to_null(load_table(spark, data_dir, "creator_features"))
    return merge(load_table(spark, data_dir, "list_entries"), features, JOIN_KEY)


def list_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries in each curated list that match zero, one or multiple feature rows."""
    entries = deduplicate_entries(load_table(spark, data_dir, "list_entries"))
    entry_counts = entries.groupBy("list_id", JOIN_KEY).agg(F.count("*").alias("n"))
    match_counts = (
        load_table(spark, data_dir, "creator_features")
        .groupBy(JOIN_KEY)
        .agg(F.count("*").alias("n_matches"))
    )
    return (
        skew_safe_join(entry_counts, match_counts, JOIN_KEY)
        .groupBy("list_id")
        .agg(
            F.expr("sum(n) AS n_entries"),
            F.expr("sum(if(n_matches IS NULL, n, 0)) AS n_unmatched"),
            F.expr("sum(if(n_matches = 1, n, 0)) AS n_single"),
            F.expr("sum(if(n_matches > 1, n, 0)) AS n_multiplied"),
            F.expr("count(channel_id) AS n_channels"),
            F.expr("sum(n * coalesce(n_matches, 0)) AS n_result_rows"),
        )
    )


def _load_parsed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.parse_csv(load_table(spark, data_dir, "list_uploads"))
