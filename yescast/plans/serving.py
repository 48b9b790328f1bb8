"""Serving-time feature encoding and training-serving skew checks for the stored models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yescast.functions.sql_text import nan_to_null_expr
from yescast.models.inputs import InputLayout, ModelInput
from yescast.models.store import ModelStore
from yescast.operators.categories import bucket_name, value_counts
from yescast.operators.columns import union_by_name
from yescast.operators.preparation import FeatureRecipe, training_rows
from yescast.runtime import create_local_df
from yescast.schema import CATEGORICAL_FEATURES, FLAG_FEATURES, NUMERIC_FEATURES
from yescast.sources.tables import load_table


def model_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each stored model's category values from its input names and count the matching feature rows."""
    pattern = rf"(?s)\A({'|'.join(CATEGORICAL_FEATURES)})_bucket_(.*)"
    vocabulary = (
        load_table(spark, data_dir, "stored_models")
        .select("model_id", F.posexplode("feature_names").alias("input_no", "name"))
        .filter(F.col("name").rlike(pattern))
        .withColumn("feature", F.regexp_extract("name", pattern, 1))
        .withColumn("category_value", F.regexp_extract("name", pattern, 2))
    )
    counts = value_counts(
        load_table(spark, data_dir, "creator_features"), CATEGORICAL_FEATURES
    )
    return vocabulary.join(counts, ["feature", "category_value"], "left").selectExpr(
        "model_id",
        "input_no",
        "feature",
        "category_value",
        "coalesce(n, 0) AS n_feature_rows",
    )


def serving_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each creator's categories using the served model's vocabulary rather than current frequencies."""
    bucketed = _with_category_buckets(
        load_table(spark, data_dir, "creator_features"),
        _load_served_layout(spark, data_dir),
    )
    return bucketed.selectExpr(
        "channel_id",
        *(f"{name} AS {bucket_name(name)}" for name in CATEGORICAL_FEATURES),
    )


def serving_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each creator's feature vector in the order the served model expects."""
    features = load_table(spark, data_dir, "creator_features")
    return features.select(
        "channel_id",
        _load_served_layout(spark, data_dir).vector(features).alias("inputs"),
    )


def serving_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each input as matched, zero-filled (missing from the data) or dropped (unused by the served model)."""
    layout = _load_served_layout(spark, data_dir)
    features = _with_category_buckets(
        load_table(spark, data_dir, "creator_features"), layout
    )
    name_exprs = [
        *(
            f"if({nan_to_null_expr(features.schema[name])} IS NULL, NULL, '{name}')"
            for name in NUMERIC_FEATURES
        ),
        *(
            f"concat('{ModelInput.flag(name, '').name}', {name})"
            for name in FLAG_FEATURES
        ),
        *(
            f"concat('{ModelInput.bucket(name, '').name}', {name})"
            for name in CATEGORICAL_FEATURES
        ),
    ]
    observed_inputs = features.selectExpr(
        f"stack({len(name_exprs)}, {', '.join(name_exprs)}) AS input_name", "1L AS n"
    ).dropna()
    numeric_inputs = create_local_df(
        spark, ((name, 0) for name in NUMERIC_FEATURES), "input_name string, n bigint"
    )
    grouped_inputs = union_by_name(
        [observed_inputs, numeric_inputs, layout.to_table(spark)]
    ).groupBy("input_name")
    return grouped_inputs.agg(
        F.max("input_no").alias("input_no"), F.sum("n").alias("n")
    ).selectExpr(
        "input_name",
        "input_no",
        "CASE WHEN n IS NULL THEN 'zero_filled' WHEN input_no IS NULL THEN 'dropped' ELSE 'matched' END AS alignment",
        "coalesce(n, 0) AS n_rows",
    )


def bucket_share_train_vs_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training and serving distributions over the served model's buckets to detect a stale vocabulary."""
    layout = _load_served_layout(spark, data_dir)
    train_df = _with_category_buckets(
        training_rows(load_table(spark, data_dir, "invitations"), FeatureRecipe()),
        layout,
    )
    serving_df = _with_category_buckets(
        load_table(spark, data_dir, "creator_features"), layout
    )
    dataset_counts = [
        value_counts(train_df, CATEGORICAL_FEATURES).selectExpr(
            "*", "n AS n_train", "0L AS n_serve"
        ),
        value_counts(serving_df, CATEGORICAL_FEATURES).selectExpr(
            "*", "0L AS n_train", "n AS n_serve"
        ),
    ]
    buckets = (
        union_by_name(dataset_counts)
        .repartition("feature")
        .groupBy("feature", F.col("category_value").alias("bucket"))
    )
    counts = buckets.agg(
        F.sum("n_train").alias("n_train"), F.sum("n_serve").alias("n_serve")
    )
    feature_window = Window.partitionBy("feature")
    return counts.withColumns(
        {
            f"{dataset}_share": F.try_divide(
                f"n_{dataset}", F.sum(f"n_{dataset}").over(feature_window)
            )
            for dataset in ("train", "serve")
        }
    )


def _load_served_layout(spark: SparkSession, data_dir: str) -> InputLayout:
    return ModelStore(spark, data_dir).served().layout


def _with_category_buckets(df: DataFrame, layout: InputLayout) -> DataFrame:
    return df.withColumns({name: layout.bucket(name) for name in CATEGORICAL_FEATURES})
