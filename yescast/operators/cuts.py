"""Binning of values by sorted cut points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yescast.functions.sql_text import double_array_literal
from yescast.operators.lookup import MAX_LITERALS
from yescast.runtime import create_local_df


def constant_array(spark: SparkSession, values: Sequence[float]) -> Column:
    """Build a constant array column from finite doubles.

    Large arrays use a scalar subquery, because Spark would print a literal in every query plan.
    """
    if len(values) <= MAX_LITERALS:
        return F.expr(double_array_literal(values))
    return create_local_df(spark, [(values,)], "constants array<double>").scalar()


def with_bin_index(
    df: DataFrame, output_col: str, value: Column, cuts: Column, max_cuts: int
) -> DataFrame:
    """Add the bin index of ``value``: the number of elements in the ascending array ``cuts`` that are <= ``value``.

    The binary search is unrolled into one projection per step, which keeps it inside Spark's generated code.
    """
    df = df.withColumn(output_col, F.lit(0))
    index = F.col(output_col)
    for bit in reversed(range(max_cuts.bit_length())):
        step = 1 << bit
        df = df.withColumn(
            output_col,
            F.when(F.get(cuts, index + (step - 1)) <= value, index + step).otherwise(
                index
            ),
        )
    return df
