"""A model's ordered inputs: the contract between training and scoring."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from yescast.functions.sql_text import (
    category_expr,
    nan_to_null_expr,
    quoted,
    text_literal,
)
from yescast.operators.categories import (
    OTHER,
    bucket,
    bucket_name,
    top_n_values,
    value_counts,
)
from yescast.operators.preparation import FeatureRecipe
from yescast.runtime import collect_bounded, get_configured_limit, create_local_df
from yescast.schema import (
    CATEGORICAL_FEATURES,
    FLAG_FEATURES,
    NUMERIC_FEATURES,
    TABLE_SCHEMAS,
)

MAX_INDICATORS_PER_FEATURE = 999
MAX_INPUTS = 5000

_INTEGER_PATTERN = re.compile("0|-?[1-9][0-9]*")


class ModelInput(NamedTuple):
    """One model input. Numeric inputs have no ``value``; unmapped inputs also have no ``feature`` and are always 0."""

    name: str
    feature: str | None = None
    value: str | None = None

    @classmethod
    def measure(cls, feature: str) -> ModelInput:
        return cls(feature, feature)

    @classmethod
    def flag(cls, feature: str, value: str) -> ModelInput:
        return cls(f"{feature}_{value}", feature, value)

    @classmethod
    def bucket(cls, feature: str, value: str) -> ModelInput:
        return cls(f"{bucket_name(feature)}_{value}", feature, value)

    @property
    def is_bucket(self) -> bool:
        return self.value is not None and self == self.bucket(self.feature, self.value)


@dataclass(frozen=True)
class InputLayout:
    """A model's ordered inputs and the expressions that derive them from a feature row."""

    inputs: tuple[ModelInput, ...]

    def __post_init__(self) -> None:
        if len(self.inputs) > (
            max_inputs := get_configured_limit("maxInputs", MAX_INPUTS)
        ):
            raise ValueError(f"More than {max_inputs:,} model inputs")
        if len(set(self.names)) < len(self.inputs):
            raise ValueError("Two model inputs have the same name")

    @classmethod
    def from_names(cls, names: Iterable[str]) -> InputLayout:
        """Infer the layout of a model that was saved with only its input names."""
        return cls(tuple(map(_parse_input_name, names)))

    @classmethod
    def from_table(cls, table: DataFrame) -> InputLayout:
        """Load the layout from a ``model_inputs`` table."""
        rows = collect_bounded(
            table, get_configured_limit("maxInputs", MAX_INPUTS), "model inputs"
        )
        rows.sort(key=lambda row: row.input_no)
        return cls(
            tuple(
                ModelInput(row.input_name, row.feature, row.category_value)
                for row in rows
            )
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert this layout to a ``model_inputs`` table."""
        rows = ((idx, *item) for idx, item in enumerate(self.inputs))
        return create_local_df(spark, rows, TABLE_SCHEMAS["model_inputs"])

    @property
    def names(self) -> list[str]:
        return [item.name for item in self.inputs]

    @cached_property
    def measures(self) -> dict[str, int]:
        """The input index of each numeric feature."""
        return {
            item.feature: idx
            for idx, item in enumerate(self.inputs)
            if item.feature and item.value is None
        }

    @cached_property
    def indicators(self) -> dict[str, dict[str, int]]:
        """A mapping from value to input index for each flag or categorical feature."""
        indices = {}
        for idx, item in enumerate(self.inputs):
            if item.value is not None:
                indices.setdefault(item.feature, {})[item.value] = idx
        return indices

    @cached_property
    def others(self) -> dict[str, int]:
        """The input index of the out-of-vocabulary bucket for each categorical feature that has one."""
        return {
            item.feature: idx
            for idx, item in enumerate(self.inputs)
            if item.is_bucket and item.value == OTHER
        }

    def vocabulary(self, feature: str) -> list[str]:
        """Return the model's bucket values for a categorical feature."""
        return [
            item.value
            for item in self.inputs
            if item.feature == feature and item.is_bucket
        ]

    def bucket(self, feature: str) -> Column:
        """Map a feature column to buckets using this model's vocabulary."""
        return bucket(F.col(quoted(feature)), self.vocabulary(feature))

    def sources(self, schema: StructType) -> dict[str, str]:
        """Return SQL for each schema column the model reads. Integer and string categories are used as is."""
        return {
            field.name: (
                category_expr(field)
                if self._is_read_as_text(field)
                else nan_to_null_expr(field)
            )
            for field in schema
            if field.name in self.measures or field.name in self.indicators
        }

    def elements(self, schema: StructType) -> list[str]:
        """Return SQL for each input in order. Missing numeric values are null; inputs with no source column are 0."""
        sources = self.sources(schema)

        def build_input_expr(item: ModelInput) -> str:
            source = sources.get(item.feature)
            if source is None or item.value is None:
                return source or "0"
            if item.is_bucket and item.value == OTHER:
                known_values = ", ".join(
                    text_literal(value)
                    for value in self.vocabulary(item.feature)
                    if value != OTHER
                )
                return (
                    f"(string({source}) IN ({known_values})) <=> false"
                    if known_values
                    else f"{source} IS NOT NULL"
                )
            if isinstance(schema[item.feature].dataType, IntegralType):
                return (
                    f"{source} <=> {item.value}"
                    if _INTEGER_PATTERN.fullmatch(item.value)
                    else "0"
                )
            return f"{source} <=> {text_literal(item.value)}"

        return [f"double({build_input_expr(item)})" for item in self.inputs]

    def set_indicators(self, schema: StructType) -> list[str]:
        """Return SQL for the active one-hot index (-1 if none) of each flag or categorical feature in the schema."""
        sources = self.sources(schema)

        def build_index_expr(feature: str) -> str:
            index_by_value = self.indicators[feature]
            position = f"array_position(array({', '.join(map(text_literal, index_by_value))}), string({sources[feature]}))"
            choices = ", ".join(
                map(str, [self.others.get(feature, -1), *index_by_value.values()])
            )
            return f"coalesce(get(array({choices}), int({position})), -1)"

        return [
            build_index_expr(feature)
            for feature in self.indicators
            if feature in sources
        ]

    def vector(self, df: DataFrame) -> Column:
        """Return an array column of the bucketed, one-hot encoded inputs in layout order."""
        return F.expr(
            f"CAST(array({', '.join(self.elements(df.schema))}) AS array<double>)"
        )

    def align(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Select ``passthrough_cols`` followed by one named column per input, in layout order."""
        named_exprs = zip(self.elements(df.schema), self.names, strict=True)
        return df.select(
            *passthrough_cols, *(F.expr(expr).alias(name) for expr, name in named_exprs)
        )

    def _is_read_as_text(self, field: StructField) -> bool:
        return field.name in self.indicators and not isinstance(
            field.dataType, IntegralType
        )


def fit_input_layout(df: DataFrame, recipe: FeatureRecipe) -> InputLayout:
    """Fit the input layout in one scan of the training data: numeric features, flag values, then category buckets.

    String columns that the recipe neither buckets nor drops are encoded like flags.
    """
    excluded_cols = {recipe.key, recipe.label, *recipe.drop, *recipe.bucket_sizes}
    fields = [field for field in df.schema if field.name not in excluded_cols]
    flags = [
        field.name
        for field in fields
        if field.name in recipe.flags or isinstance(field.dataType, StringType)
    ]
    inputs = [
        ModelInput.measure(field.name)
        for field in fields
        if field.name not in flags
        and isinstance(field.dataType, NumericType | BooleanType)
    ]
    max_values = get_configured_limit("maxValuesPerFeature", MAX_INDICATORS_PER_FEATURE)
    ranked_values = _values_by_frequency(
        df, [*flags, *recipe.bucket_sizes], max_values + 1
    )
    for feature, values in ranked_values.items():
        size = recipe.bucket_sizes.get(feature)
        is_bounded = size is not None and 0 <= size <= max_values
        if len(values) > max_values and not is_bounded:
            raise ValueError(
                f"{feature} has too many values to encode; give it a smaller bucket size or drop it"
            )
        if feature in flags:
            sort_key = (
                Decimal if isinstance(df.schema[feature].dataType, NumericType) else str
            )
            inputs += [
                ModelInput.flag(feature, value)
                for value in sorted(values, key=sort_key)
            ]
        else:
            top_values = values[:size]
            buckets = (
                {*top_values, OTHER} if len(top_values) < len(values) else top_values
            )
            inputs += [ModelInput.bucket(feature, value) for value in sorted(buckets)]
    return InputLayout(tuple(inputs))


def _values_by_frequency(
    df: DataFrame, features: list[str], n: int
) -> dict[str, list[str]]:
    values = {feature: [] for feature in features}
    if features:
        ranked = top_n_values(value_counts(df, features), n).collect()
        for row in sorted(ranked, key=lambda row: row.rank_no):
            values[row.feature].append(row.category_value)
    return values


def _parse_input_name(name: str) -> ModelInput:
    if name in NUMERIC_FEATURES:
        return ModelInput.measure(name)
    flag, _, value = name.rpartition("_")
    if flag in FLAG_FEATURES and value in ("0", "1"):
        return ModelInput.flag(flag, value)
    for feature in CATEGORICAL_FEATURES:
        prefix = ModelInput.bucket(feature, "").name
        if name.startswith(prefix):
            return ModelInput.bucket(feature, name.removeprefix(prefix))
    return ModelInput(name)
