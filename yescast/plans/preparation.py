"""Training data preparation: cleaning, encoding and splitting the invitations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yescast.models.inputs import fit_input_layout
from yescast.operators.categories import estimate_top_values, top_values, value_shares
from yescast.operators.columns import nan_to_null
from yescast.operators.narrowing import measure_ranges, narrow
from yescast.operators.preparation import (
    FeatureRecipe,
    OutlierRule,
    prepare_training_data,
    remove_outliers,
    training_rows,
)
from yescast.operators.sampling import exact_stratified_split, hash_split
from yescast.runtime import unique_shared_path, create_local_df
from yescast.schema import CATEGORICAL_FEATURES
from yescast.sources.tables import load_table, store, get_table_path

RECIPE = FeatureRecipe()


def narrow_numeric_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the invitations with numeric columns downcast, including floats; return each column's range and type."""
    invitations = load_table(spark, data_dir, "invitations")
    ranges = measure_ranges(invitations, floats=True)
    narrow(invitations, ranges).write.parquet(
        get_table_path(unique_shared_path(spark, "narrowed"), "invitations")
    )
    schema = "column_name string, min_value double, max_value double, narrow_type string, stored_type string"
    return create_local_df(spark, ranges, schema)


def remove_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out invitations with very large channels or negative account ages, keeping missing values."""
    rules = [*RECIPE.outlier_rules, OutlierRule("account_age_days", 0, is_above=False)]
    filtered_df = remove_outliers(load_table(spark, data_dir, "invitations"), rules)
    return nan_to_null(
        filtered_df.select(RECIPE.key, RECIPE.label, *(rule.column for rule in rules))
    )


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each game, country and language across all invitations."""
    return value_shares(
        load_table(spark, data_dir, "invitations"), CATEGORICAL_FEATURES
    )


def top_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bucket vocabularies: the most frequent values in the training data, with their cumulative share."""
    return top_values(_load_training_rows(spark, data_dir), RECIPE.bucket_sizes)


def top_category_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent category values across all invitations using bounded memory."""
    return estimate_top_values(
        load_table(spark, data_dir, "invitations"), RECIPE.bucket_sizes
    )


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set: bucket categories, cast flags to strings, and drop the key and raw category columns."""
    return prepare_training_data(load_table(spark, data_dir, "invitations"), RECIPE)


def training_column_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ordered list of model inputs in the format used for scoring."""
    layout = fit_input_layout(_load_training_rows(spark, data_dir), RECIPE)
    return store(
        layout.to_table(spark),
        get_table_path(unique_shared_path(spark, "layout"), "model_inputs"),
    )


def one_hot_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each training row as a label and a vector of numeric and one-hot features."""
    train_df = _load_training_rows(spark, data_dir)
    feature_vector = fit_input_layout(train_df, RECIPE).vector(train_df)
    return train_df.select(
        RECIPE.key,
        F.col(RECIPE.label).cast("double").alias("label"),
        feature_vector.alias("inputs"),
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to train or test, with exactly 20% of each label in the test set."""
    return exact_stratified_split(
        _load_training_rows(spark, data_dir).select(RECIPE.key, RECIPE.label),
        RECIPE.label,
        RECIPE.key,
    )


def stratified_split_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to train or test (about 20%) by hashing their ID, so assignments are stable as the data changes."""
    return hash_split(
        _load_training_rows(spark, data_dir).select(RECIPE.key, RECIPE.label),
        RECIPE.key,
    )


def _load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(load_table(spark, data_dir, "invitations"), RECIPE)
