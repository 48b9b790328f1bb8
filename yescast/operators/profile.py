"""Column profiling for data quality checks: row, distinct and empty value counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from yescast.functions.formats import rounded_share
from yescast.functions.sql_text import is_empty, nan_to_null_expr, text_literal
from yescast.operators.columns import require_unique_columns, union_by_name
from yescast.runtime import sketch_merge_salt

# A column is flagged when more than this percentage of its values are empty.
MOSTLY_EMPTY_PERCENT = 95

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def is_mostly_empty() -> Column:
    """Check whether ``n_empty`` / ``n`` exceeds the threshold, using integers so that exactly 95% is not flagged."""
    return F.expr(f"n_empty * 100 > n * {MOSTLY_EMPTY_PERCENT}")


def profile_columns(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute exact statistics per group and column in a single scan, regardless of table width.

    The output has column_no, column_name, n, n_missing, n_distinct (excluding missing values), n_unique (counting
    missing as one value), n_empty, empty_share, is_mostly_empty, and the rounded cardinality_fraction and
    empty_fraction.
    """
    fields = _profiled_fields(df, group_cols)
    value_counts_df = _value_counts(df, group_cols, fields)
    if not group_cols:
        # Emit a row for every column even if the table is empty.
        all_columns_df = df.sparkSession.range(0, len(fields), numPartitions=1)
        value_counts_df = union_by_name(
            [
                value_counts_df,
                all_columns_df.selectExpr("int(id) AS column_no", "0L AS count"),
            ]
        )
    counts_df = value_counts_df.groupBy(*group_cols, "column_no").agg(
        F.expr("sum(count) AS n"),
        F.expr("sum(if(is_missing, count, 0)) AS n_missing"),
        F.expr("count_if(NOT is_missing) AS n_distinct"),
        F.expr("count_if(count > 0) AS n_unique"),
        F.expr("sum(if(is_empty, count, 0)) AS n_empty"),
    )
    name_literals = ", ".join(text_literal(field.name) for field in fields)
    return counts_df.withColumns(
        {
            "column_name": F.expr(f"array({name_literals})[column_no]"),
            "cardinality_fraction": rounded_share("n_distinct", "n"),
            "empty_share": F.expr("try_divide(n_empty, n)"),
            "empty_fraction": rounded_share("n_empty", "n"),
            "is_mostly_empty": is_mostly_empty(),
        }
    )


def profile_empty_values(
    df: DataFrame, group_cols: Sequence[str] = (), *, estimate_unique: bool = False
) -> DataFrame:
    """Compute n, n_empty and is_mostly_empty per group and column_name in one fixed-size aggregation.

    Streaming DataFrames are supported unless ``estimate_unique`` is set. That option adds n_unique_estimate from
    HyperLogLog sketches, which are merged in a two-stage aggregation.
    """
    fields = _profiled_fields(df, group_cols)
    count_exprs = {"n": "count(*)"} | {
        f"_empty_{i}": f"count_if({is_empty(field)})" for i, field in enumerate(fields)
    }
    stat_exprs = [
        f"{text_literal(field.name)} AS column_name, _empty_{i} AS n_empty"
        for i, field in enumerate(fields)
    ]
    if estimate_unique:
        wide_df = _aggregate_with_sketches(
            df, group_cols, count_exprs, [nan_to_null_expr(field) for field in fields]
        )
        estimate_template = "least(hll_sketch_estimate(_sketch_{0}), _present_{0}) + int(_present_{0} < n) AS n_unique_estimate"
        stat_exprs = [
            f"{expr}, {estimate_template.format(i)}"
            for i, expr in enumerate(stat_exprs)
        ]
    else:
        wide_df = df.groupBy(*group_cols).agg(
            *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items())
        )
    wide_df = wide_df.withColumn(
        "figures",
        F.expr(f"array({', '.join(f'struct({expr})' for expr in stat_exprs)})"),
    )
    return wide_df.select(*group_cols, "n", F.inline("figures")).withColumn(
        "is_mostly_empty", is_mostly_empty()
    )


def _profiled_fields(df: DataFrame, group_cols: Sequence[str]) -> list[StructField]:
    require_unique_columns(df)
    return [field for field in df.schema if field.name not in group_cols]


def _value_counts(
    df: DataFrame, group_cols: Sequence[str], fields: Sequence[StructField]
) -> DataFrame:
    """Count each value of each column, unpivoting into one value column per data type to preserve types."""
    types = dict.fromkeys(field.dataType for field in fields)
    slots = [StructField(f"slot_{i}", data_type) for i, data_type in enumerate(types)]
    stack_args = []
    for column_no, field in enumerate(fields):
        stack_args.append(str(column_no))
        stack_args += [
            nan_to_null_expr(field) if field.dataType == slot.dataType else "NULL"
            for slot in slots
        ]
    stacked_cols = ["column_no", *(slot.name for slot in slots)]
    stacked_df = df.select(
        *group_cols,
        F.expr(f"stack({len(fields)}, {', '.join(stack_args)})").alias(*stacked_cols),
    )
    counts_df = stacked_df.groupBy(*group_cols, *stacked_cols).count()
    return counts_df.selectExpr(
        "*",
        " AND ".join(f"{slot.name} IS NULL" for slot in slots) + " AS is_missing",
        " AND ".join(map(is_empty, slots)) + " AS is_empty",
    )


def _aggregate_with_sketches(
    df: DataFrame,
    group_cols: Sequence[str],
    count_exprs: dict[str, str],
    value_exprs: Sequence[str],
) -> DataFrame:
    """Aggregate ``count_exprs`` per group, plus a non-null count and a HyperLogLog sketch for each value expression."""
    count_exprs = count_exprs | {
        f"_present_{i}": f"count({expr})" for i, expr in enumerate(value_exprs)
    }
    sketch_exprs = {
        f"_sketch_{i}": f"hll_sketch_agg(if({expr} IS NULL, NULL, xxhash64({expr})), {_SKETCH_BITS})"
        for i, expr in enumerate(value_exprs)
    }
    agg_exprs = (
        F.expr(f"{expr} AS {name}")
        for name, expr in (count_exprs | sketch_exprs).items()
    )
    partial_aggs_df = df.groupBy(*group_cols, sketch_merge_salt()).agg(*agg_exprs)
    merge_exprs = [f"sum({name}) AS {name}" for name in count_exprs] + [
        f"hll_union_agg({name}) AS {name}" for name in sketch_exprs
    ]
    return (
        partial_aggs_df.groupBy(*group_cols)
        .agg(*map(F.expr, merge_exprs))
        .fillna(0, list(count_exprs))
    )
