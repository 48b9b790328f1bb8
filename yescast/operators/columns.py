"""Schema validation and cleanup helpers that apply across a DataFrame's columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from yescast.functions.sql_text import alias_expr, nan_to_null_expr


def require_unique_columns(df: DataFrame) -> None:
    """Raise ValueError on duplicate column names, ignoring case to match Spark's name resolution."""
    duplicates = [
        name
        for name, n in Counter(name.lower() for name in df.columns).items()
        if n > 1
    ]
    if duplicates:
        raise ValueError(f"Repeated column names: {', '.join(duplicates)}")


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ValueError if configured columns are missing, since Spark would silently ignore some of them."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise ValueError(f"Unknown columns: {', '.join(missing)}")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace every NaN with null."""
    return df.selectExpr(
        *(alias_expr(nan_to_null_expr(field), field.name) for field in df.schema)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
