"""Read, build, sample and profile warehouse tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yescast.jobs import feature_tables
from yescast.operators.columns import union_by_name
from yescast.operators.lookup import filter_by_keys
from yescast.operators.profile import profile_empty_values, profile_columns
from yescast.operators.sampling import random_sample
from yescast.operators.summary import row_count, summarise_full_table
from yescast.runtime import create_local_df
from yescast.sources.catalog import create_unique_schema, qualified_name
from yescast.sources.tables import load_table, read_table, register_table

PROFILED_TABLES = ("invitations", "creator_features", "sponsorships")
COUNTED_TABLES = (*PROFILED_TABLES, "list_entries")
SUMMARISED_COLUMNS = ("application_id", "campaign_id", "status", "offer_usd", "message")


def read_table_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the sponsorships view twice: for accepted offers of at least $100, and for the 100 highest offers."""
    register_table(spark, data_dir, "sponsorships")
    sort_order = [
        F.desc_nulls_last("offer_usd"),
        F.asc_nulls_last("application_id"),
        F.asc_nulls_last("status"),
    ]
    results = {
        "filtered": read_table(
            spark,
            "sponsorships",
            where="status = 'accepted' AND offer_usd >= 100",
            limit=0,
        ),
        "limited": read_table(
            spark, "sponsorships", where="", limit=100, order_by=sort_order
        ),
    }
    return _union_with_source_label("read_name", results).select(
        "read_name", "application_id", "status", "offer_usd"
    )


def filter_by_value_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sponsorships matching three campaign lists: empty, top five by row count, and all with an offer of $500+."""
    sponsorships = load_table(spark, data_dir, "sponsorships")
    campaigns = sponsorships.filter("campaign_id IS NOT NULL")
    campaign_counts = (
        campaigns.groupBy("campaign_id").count().orderBy(F.desc("count"), "campaign_id")
    )
    top_campaign_ids = [row.campaign_id for row in campaign_counts.take(5)]
    high_offer_campaigns = (
        campaigns.filter("offer_usd >= 500").select("campaign_id").distinct()
    )

    def count_matches(
        campaign_ids: DataFrame | list[int], n_values: Column
    ) -> DataFrame:
        counts = filter_by_keys(sponsorships, "campaign_id", campaign_ids).agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("application_id").alias("n_applications"),
        )
        return counts.select(n_values.cast("bigint").alias("n_values"), "*")

    counts_by_list = {
        "empty": count_matches([], F.lit(0)),
        "short": count_matches(top_campaign_ids, F.lit(len(top_campaign_ids))),
        "long": count_matches(
            high_offer_campaigns, high_offer_campaigns.agg(F.count("*")).scalar()
        ),
    }
    return _union_with_source_label("list_name", counts_by_list)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse table's row count, both as a number and as an aligned report line."""
    return union_by_name(
        row_count(load_table(spark, data_dir, name), "interim", name)
        for name in COUNTED_TABLES
    )


def build_channel_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sponsorship log into a stored feature table with one history row per channel."""
    config = _build_config(spark, data_dir, "channel_history")
    feature_tables.build_tables(spark, config)
    return spark.table(qualified_name(config.schema, "channel_history"))


def build_feature_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the smoke-test table and a copy of the sponsorship log, then profile the columns of a sample of each."""
    summaries = feature_tables.run(
        spark, _build_config(spark, data_dir, "scripts_test", "sponsorships_full")
    )
    rows = [
        (
            summary.table_name,
            column.column_name,
            summary.n_rows,
            column.n,
            column.n_unique,
            column.empty_share,
        )
        for summary in summaries
        for column in summary.columns
    ]
    return create_local_df(
        spark,
        rows,
        "table_name string, column_name string, table_rows bigint, sample_rows bigint, n_unique bigint, "
        "empty_fraction double",
    )


def random_table_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10,000 random rows from the sponsorship log."""
    return random_sample(load_table(spark, data_dir, "sponsorships"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact row count, distinct count and empty fraction of every column in the warehouse tables."""
    profiles = {
        name: profile_columns(load_table(spark, data_dir, name))
        for name in PROFILED_TABLES
    }
    return _union_with_source_label("table_name", profiles).select(
        "table_name",
        "column_name",
        "n",
        "n_unique",
        "cardinality_fraction",
        "empty_fraction",
        "is_mostly_empty",
    )


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact empty counts and approximate distinct counts per warehouse column, without shuffling values."""
    profiles = {
        name: profile_empty_values(
            load_table(spark, data_dir, name), estimate_unique=True
        )
        for name in PROFILED_TABLES
    }
    return _union_with_source_label("table_name", profiles).select(
        "table_name",
        "column_name",
        "n",
        "n_empty",
        "is_mostly_empty",
        "n_unique_estimate",
    )


def column_profile_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the sponsorship log by campaign to find campaigns with missing or degenerate data."""
    return profile_columns(
        load_table(spark, data_dir, "sponsorships"), ["campaign_id"]
    ).selectExpr(
        "campaign_id",
        "column_name",
        "n",
        "n_unique",
        "empty_share AS empty_fraction",
        "is_mostly_empty",
    )


def table_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest sponsorship rows, a separator and the column profile as text, and print them as Markdown."""
    sponsorships = load_table(spark, data_dir, "sponsorships")
    summary = summarise_full_table(
        sponsorships,
        "interim",
        "sponsorships",
        SUMMARISED_COLUMNS,
        latest_by="loaded_at",
    )
    print(summary.markdown())
    schema = ", ".join(
        ["line_no int", *(f"{name} string" for name in ("label", *SUMMARISED_COLUMNS))]
    )
    return create_local_df(
        spark,
        ((line_no, *line) for line_no, line in enumerate(summary.lines(), 1)),
        schema,
    )


def _build_config(
    spark: SparkSession, data_dir: str, *tables: str
) -> feature_tables.BuildConfig:
    register_table(spark, data_dir, "sponsorships")
    return feature_tables.BuildConfig(
        create_unique_schema(spark, "interim"), tables, create_all=False, force=True
    )


def _union_with_source_label(
    label_column: str, dfs_by_label: dict[str, DataFrame]
) -> DataFrame:
    return union_by_name(
        df.select(F.lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )
