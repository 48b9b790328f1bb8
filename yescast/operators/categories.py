"""Category frequency counts and bucketing of rare values. String comparisons are always exact."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yescast.functions.sql_text import category_expr, text_literal
from yescast.operators.columns import require_columns
from yescast.operators.lookup import MAX_LITERALS, skew_safe_join
from yescast.operators.ordering import (
    top_n_per_group,
    with_rank,
    with_running_aggregates_by_counter,
)
from yescast.runtime import sketch_merge_salt, create_local_df

OTHER = "Other"

VocabularySizes = Mapping[str, int | None]

# With this many counters, the error of a frequent-items sketch is below 0.05% of the row count.
_SKETCH_COUNTERS = 10_000


def value_counts(df: DataFrame, features: Collection[str]) -> DataFrame:
    """Count the non-null values of all features in one scan, returning feature, category_value and n."""
    require_columns(df, features)
    stack_args = ", ".join(
        f"{text_literal(name)}, {category_expr(df.schema[name])}" for name in features
    )
    return (
        df.selectExpr(
            f"stack({len(features)}, {stack_args}) AS (feature, category_value)"
        )
        .filter("feature IS NOT NULL AND category_value IS NOT NULL")
        .groupBy("feature", "category_value")
        .agg(F.count("*").alias("n"))
    )


def value_shares(df: DataFrame, features: Collection[str]) -> DataFrame:
    """Return ``value_counts`` with each value's ``share`` of the rows where its feature is non-null."""
    counts = value_counts(df, features)
    return counts.withColumn("share", F.col("n") / _non_null_count(counts))


def top_n_values(counts: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` rows of ``value_counts`` per feature with ``rank_no``, breaking ties by ascending value."""
    return top_n_per_group(counts, ["feature"], _frequency_order(), n)


def top_values(df: DataFrame, sizes: VocabularySizes) -> DataFrame:
    """Return each feature's most frequent values as feature, rank_no, category_value, n and covered_share.

    A size of None keeps all values, 0 keeps none, and a negative size drops that many of the least frequent.
    """
    counts = value_counts(df, sizes)
    size = _lookup_by_feature(
        {name: "NULL" if size is None else f"{size:d}" for name, size in sizes.items()}
    )
    if all(size is not None and 0 <= size <= MAX_LITERALS for size in sizes.values()):
        ranked = top_n_values(counts, max(sizes.values()))
        running_window = Window.partitionBy("feature").orderBy("rank_no")
        ranked = ranked.withColumns(
            {"covered": F.sum("n").over(running_window), "n_kept": size}
        )
    else:
        ranked = with_rank(counts, ["feature"], _frequency_order())
        cardinalities = dict(ranked.groupBy("feature").count().collect())
        rank_limits = {
            name: f"{len(range(cardinalities.get(name, 0))[:size])}"
            for name, size in sizes.items()
        }
        ranked = with_running_aggregates_by_counter(
            ranked, ["feature"], "rank_no", {"covered": (F.sum, F.col("n"))}
        )
        ranked = ranked.withColumn("n_kept", _lookup_by_feature(rank_limits))
    covered_share = F.col("covered") / _non_null_count(counts)
    return ranked.filter("rank_no <= n_kept").select(
        "feature",
        "rank_no",
        "category_value",
        "n",
        covered_share.alias("covered_share"),
    )


def estimate_top_values(df: DataFrame, sizes: Mapping[str, int]) -> DataFrame:
    """Estimate each feature's most frequent values, returning feature, rank_no, category_value and n_estimate.

    Only fixed-size frequent-items sketches are shuffled, regardless of cardinality, and they are merged in
    two stages.
    """
    require_columns(df, sizes)
    indices = range(len(sizes))
    text_df = df.selectExpr(
        *(
            f"{category_expr(df.schema[name])} AS text_{i}"
            for i, name in enumerate(sizes)
        )
    )
    # Spark cannot combine sketches in an empty task, so add a row of nulls and run the final merge in one task.
    padded_df = text_df.union(
        df.sparkSession.range(0, 1, numPartitions=1).selectExpr(*["NULL"] * len(sizes))
    )
    partial_sketches = padded_df.groupBy(sketch_merge_salt()).agg(
        *(
            F.expr(
                f"approx_top_k_accumulate(text_{i}, {_SKETCH_COUNTERS}) AS sketch_{i}"
            )
            for i in indices
        ),
        *(F.expr(f"count(text_{i}) AS n_{i}") for i in indices),
    )
    merge_exprs = (
        f"approx_top_k_combine(sketch_{i}, {_SKETCH_COUNTERS})" for i in indices
    )
    *sketches, non_null_counts = (
        partial_sketches.repartition(1)
        .selectExpr(
            *(
                f"approx_top_k_estimate({sketch}, {_SKETCH_COUNTERS})"
                for sketch in merge_exprs
            ),
            f"array({', '.join(f'sum(n_{i})' for i in indices)})",
        )
        .first()
    )
    ranked = []
    for i, (name, size), sketch, n in zip(
        indices, sizes.items(), sketches, non_null_counts, strict=True
    ):
        estimates = {value: estimate for value, estimate in sketch if value is not None}
        if len(estimates) < size and sum(estimates.values()) != n:
            # The sketch omits values rarer than its error bound. They are effectively tied, so pad with any of them.
            values = text_df.select(f"text_{i}").toDF("value").dropna()
            fallback_df = values.groupBy(F.pmod(F.xxhash64("value"), F.lit(size))).agg(
                F.min("value")
            )
            estimates = {value: 1 for _, value in fallback_df.collect()} | estimates
        top_estimates = sorted(estimates.items(), key=lambda pair: (-pair[1], pair[0]))[
            :size
        ]
        ranked += [
            (name, rank_no, *pair) for rank_no, pair in enumerate(top_estimates, 1)
        ]
    schema = "feature string, rank_no int, category_value string, n_estimate bigint"
    return create_local_df(df.sparkSession, ranked, schema)


def bucket_name(feature: str) -> str:
    return f"{feature}_bucket"


def bucket(value: Column, vocabulary: Iterable[str]) -> Column:
    """A value of the vocabulary stays, null stays null, and anything else becomes 'Other'."""
    return _bucket(value, value.isin(list(vocabulary)))


def with_buckets(
    df: DataFrame, vocabulary: DataFrame, features: Iterable[str]
) -> DataFrame:
    """Add ``<feature>_bucket`` columns from a (feature, category_value) vocabulary, joined if too large to inline."""
    vocabulary = vocabulary.select("feature", "category_value")
    entries = vocabulary.take(MAX_LITERALS + 1)
    for name in features:
        bucket_col = bucket_name(name)
        text = F.expr(category_expr(df.schema[name]))
        if len(entries) <= MAX_LITERALS:
            df = df.withColumn(
                bucket_col,
                bucket(text, (value for feature, value in entries if feature == name)),
            )
        else:
            lookup_df = vocabulary.filter(F.col("feature") == name).selectExpr(
                "category_value AS _value", "true AS _kept"
            )
            df = skew_safe_join(df.withColumn("_value", text), lookup_df, "_value")
            df = df.withColumn(
                bucket_col, _bucket(F.col("_value"), F.col("_kept"))
            ).drop("_value", "_kept")
    return df


def _bucket(value: Column, in_vocabulary: Column) -> Column:
    return F.when(value.isNull() | in_vocabulary, value).otherwise(OTHER)


def _frequency_order() -> list[Column]:
    return [F.desc("n"), F.asc("category_value")]


def _lookup_by_feature(literals: Mapping[str, str]) -> Column:
    entries = ", ".join(
        f"{text_literal(name)}, bigint({literal})" for name, literal in literals.items()
    )
    return F.expr(f"map({entries})[feature]")


def _non_null_count(counts: DataFrame) -> Column:
    """Return the current ``feature``'s non-null row count, using a scalar subquery to avoid a join on a hot key."""
    totals = counts.groupBy("feature").agg(F.sum("n").alias("n"))
    return totals.selectExpr(
        "map_from_entries(collect_list(struct(feature, n)))"
    ).scalar()[F.col("feature")]
