"""Skew-aware equi-joins. Join keys are compared exactly, and null keys never match.

No join forces a broadcast without a size check. Each is structured so that adaptive query execution (AQE) can
split skewed partitions, and keys that are skewed on both sides are salted.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yescast.functions.sql_text import quoted
from yescast.runtime import reliable_checkpoint, n_cores, create_local_df

# Longer value lists are joined instead of being inlined in the query plan.
MAX_LITERALS = 1000

MAX_BROADCAST_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 64

# Keys with a higher fan-out are salted. Salt buckets grow beyond TILE_ROWS only once their count reaches the cap.
MAX_FAN_OUT = 32
TILE_ROWS = 500
_BLOCKS_PER_CORE = 4


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate with one row per key.

    AQE splits a skewed partition only if both sides come directly from a shuffle, which an aggregate on the join
    key does not. A null-safe comparison partitions by a different expression, which forces that shuffle.
    """
    keyed_df = lookup_df.withColumnRenamed(key, "_key").filter(
        F.col("_key").isNotNull()
    )
    return df.join(keyed_df, F.col(quoted(key)).eqNullSafe(F.col("_key")), how).drop(
        "_key"
    )


def filter_by_keys(
    df: DataFrame,
    key: str,
    allowed_keys: DataFrame | Collection,
    *,
    measure: bool = False,
) -> DataFrame:
    """Keep rows whose key is in ``allowed_keys``: a collection of values or a DataFrame with the same key column.

    A small collection becomes a scan filter, and an empty one matches no rows. With ``measure``, the keys are
    materialized eagerly so that a small key set never causes a shuffle of ``df``. This helps when Spark cannot
    estimate the size of ``allowed_keys``.
    """
    key_col = F.col(quoted(key))
    if not isinstance(allowed_keys, DataFrame):
        if len(allowed_keys) <= MAX_LITERALS:
            return df.filter(
                key_col.isin(list(allowed_keys)) if allowed_keys else F.lit(False)
            )
        schema = f"{quoted(key)} {df.schema[key].dataType.simpleString()}"
        allowed_keys = create_local_df(df.sparkSession, zip(allowed_keys), schema)
    keys = allowed_keys.select(key_col).distinct()
    return skew_safe_join(
        df.filter(key_col.isNotNull()),
        broadcast_if_small(keys) if measure else keys,
        key,
        "left_semi",
    )


def fan_out_join(lookup_df: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Inner join ``df`` with ``lookup_df``, which normally has one row per key, salting keys with high fan-out.

    Spark detects skew from a join's input size, so it misses keys whose output explodes. Both sides of such a
    key are split into salt buckets, and each pair of buckets becomes a separate join key.
    """
    key_col = F.col(quoted(key))
    cores = n_cores(lookup_df.sparkSession)

    def count_salt_buckets(side: DataFrame, salt_col: str, min_rows: int) -> DataFrame:
        sizes = (
            side.filter(key_col.isNotNull())
            .groupBy(key_col)
            .agg(F.count("*").alias("_n"))
            .filter(f"_n > {min_rows}")
        )
        return sizes.select(
            key_col,
            F.expr(
                f"least(ceil(_n / {TILE_ROWS}), {_BLOCKS_PER_CORE * cores}) AS {salt_col}s"
            ),
        )

    hot_keys = count_salt_buckets(lookup_df, "_found_block", MAX_FAN_OUT)
    if hot_keys.isEmpty():
        return lookup_df.join(df, key)
    hot_keys = broadcast_if_small(
        hot_keys.join(count_salt_buckets(df, "_row_block", 0), key)
    )
    join_keys = [key, "_found_block", "_row_block"]

    def salt_and_replicate(side: DataFrame, salt: str, other_salt: str) -> DataFrame:
        # Checkpoint the random salts so that a retried task cannot assign different ones.
        salted_df = reliable_checkpoint(
            skew_safe_join(side, hot_keys, key, "inner").withColumn(
                salt, F.expr(f"floor(rand() * {salt}s)")
            )
        )
        replicated_df = salted_df.withColumn(
            other_salt, F.expr(f"explode(sequence(0, {other_salt}s - 1))")
        ).drop(f"{salt}s", f"{other_salt}s")
        # An explicit partition count stops AQE from coalescing the salted partitions because of their small input.
        return replicated_df.repartition(cores, *map(quoted, join_keys))

    unskewed_df = skew_safe_join(lookup_df, hot_keys, key, "left_anti").join(
        skew_safe_join(df, hot_keys, key, "left_anti"), key
    )
    skewed_df = salt_and_replicate(lookup_df, "_found_block", "_row_block").hint(
        "merge"
    )
    skewed_df = skewed_df.join(
        salt_and_replicate(df, "_row_block", "_found_block"), join_keys
    )
    return unskewed_df.unionByName(skewed_df.drop("_found_block", "_row_block"))


def merge(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, adding ``_x`` and ``_y`` suffixes to non-key columns present on both sides."""
    common_cols = set(left.columns) & set(right.columns) - {key}
    left = left.withColumnsRenamed({name: f"{name}_x" for name in common_cols})
    right = right.withColumnsRenamed({name: f"{name}_y" for name in common_cols})
    output_cols = left.columns + [name for name in right.columns if name != key]
    return fan_out_join(right, left, key).selectExpr(*map(quoted, output_cols))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast, measured as its size as text plus a per-row overhead."""
    n_bytes = df.selectExpr(
        f"sum(octet_length(string(struct(*))) + {_ROW_OVERHEAD_BYTES})"
    ).first()[0]
    return (n_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join, then hint a broadcast join if it is small and a sort-merge join otherwise."""
    df = reliable_checkpoint(df)
    return F.broadcast(df) if is_broadcastable(df) else df.hint("merge")
