"""Training data preparation: label filtering, outlier removal, category bucketing, column drops and flag casting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yescast.functions.sql_text import (
    category_expr,
    alias_expr,
    nan_to_null_expr,
    quoted,
)
from yescast.operators.categories import VocabularySizes, top_values, with_buckets
from yescast.operators.columns import require_columns, require_unique_columns
from yescast.schema import CATEGORICAL_FEATURES, FLAG_FEATURES


@dataclass(frozen=True)
class OutlierRule:
    """Rows strictly above the threshold are outliers, or strictly below it if ``is_above`` is false."""

    column: str
    threshold: float
    is_above: bool = True


@dataclass(frozen=True)
class FeatureRecipe:
    """Feature preparation settings. All columns except the key, the label and those in ``drop`` are model inputs."""

    key: str = "application_id"
    label: str = "is_accept"
    outlier_rules: Sequence[OutlierRule] = (OutlierRule("ccv_30_d", 700),)
    bucket_sizes: VocabularySizes = field(
        default_factory=lambda: {"most_played_game": 25, "country": 10, "language": 10}
    )
    drop: Sequence[str] = ("application_id", *CATEGORICAL_FEATURES)
    flags: Sequence[str] = FLAG_FEATURES


def remove_outliers(df: DataFrame, rules: Sequence[OutlierRule]) -> DataFrame:
    """Drop rows that any rule marks as outliers. Nulls and NaNs are never outliers."""
    require_columns(df, (rule.column for rule in rules))
    for rule in rules:
        value = F.expr(nan_to_null_expr(df.schema[rule.column]))
        df = df.filter(
            value.isNull()
            | (value <= rule.threshold if rule.is_above else value >= rule.threshold)
        )
    return df


def training_rows(df: DataFrame, recipe: FeatureRecipe) -> DataFrame:
    """Return the labelled invitations with outliers removed. Raise if the recipe references a missing column."""
    require_unique_columns(df)
    require_columns(
        df,
        [recipe.key, recipe.label, *recipe.bucket_sizes, *recipe.drop, *recipe.flags],
    )
    return remove_outliers(
        df.filter(f"{quoted(recipe.label)} IN (0, 1)"), recipe.outlier_rules
    )


def prepare_training_data(df: DataFrame, recipe: FeatureRecipe) -> DataFrame:
    """Select training rows, bucket categories, drop excluded columns, cast flags to strings and convert NaN to null."""
    training_df = training_rows(df, recipe)
    if recipe.bucket_sizes:
        training_df = with_buckets(
            training_df,
            top_values(training_df, recipe.bucket_sizes),
            recipe.bucket_sizes,
        )
    output_fields = [
        column for column in training_df.schema if column.name not in recipe.drop
    ]
    exprs = (
        (
            category_expr(column)
            if column.name in recipe.flags
            else nan_to_null_expr(column)
        )
        for column in output_fields
    )
    return training_df.selectExpr(
        *(
            alias_expr(expr, column.name)
            for expr, column in zip(exprs, output_fields, strict=True)
        )
    )
