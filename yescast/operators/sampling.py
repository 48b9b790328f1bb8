"""Random samples and train/test splits."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yescast.functions.sql_text import quoted
from yescast.operators.ordering import with_rank
from yescast.runtime import collect_bounded, reliable_checkpoint, create_local_df

SEED = 42
TEST_FRACTION = 0.2
SAMPLE_ROWS = 10_000

TRAIN, TEST = "train", "test"

# A bucket split between train and test is ranked in a single task up to this many rows.
MAX_WINDOW_ROWS = 1_000_000

_BUCKET_BITS = 12
_MAX_LABELS = 100


def random_sample(
    df: DataFrame, size: int = SAMPLE_ROWS, seed: int = SEED, n_rows: int | None = None
) -> DataFrame:
    """Return a uniform random sample of ``size`` rows, or all rows if there are at most that many.

    Oversamples slightly and drops the surplus at random, because a plain limit would be biased towards the
    first files. Pass ``n_rows`` to skip counting the input.
    """
    n_rows = df.count() if n_rows is None else n_rows
    if n_rows <= size:
        return df
    fraction = min(1.0, (size + 6 * math.sqrt(size) + 20) / n_rows)
    # Spark seeds each partition with seed + partition index, so the second seed must be far from the first.
    sampled_df = df.sample(fraction, seed).withColumn("_draw", F.rand(seed + 2**32))
    return sampled_df.orderBy("_draw").limit(size).drop("_draw")


def exact_stratified_split(
    df: DataFrame,
    label_col: str,
    key_col: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``side``, assigning ``test_fraction`` of each label's rows to the test set, rounded to the nearest row.

    Rows are counted per label and hash bucket of the key, and whole buckets are assigned to the test set until it
    is nearly at its target size. Only the boundary bucket and buckets skewed by a hot key are ranked; skewed
    buckets are split proportionally. No other rows are shuffled. The assignment depends only on the data, not
    on the file layout.
    """
    fraction = Fraction(test_fraction).limit_denominator(10_000)
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not {test_fraction}"
        )
    key_hash = F.xxhash64(F.lit(seed), quoted(key_col))
    columns = list(map(quoted, df.columns))
    bucketed_df = df.withColumn(
        "_bucket", F.shiftrightunsigned(key_hash, 64 - _BUCKET_BITS)
    )

    sizes_by_label = defaultdict(dict)
    counts_df = bucketed_df.groupBy(quoted(label_col), "_bucket").count()
    for label, bucket, n in collect_bounded(
        counts_df, _MAX_LABELS << _BUCKET_BITS, "pairs of label and bucket"
    ):
        sizes_by_label[label][bucket] = n
    quotas = [
        (label, *quota)
        for label, bucket_sizes in sizes_by_label.items()
        for quota in _test_quotas(bucket_sizes, fraction)
    ]
    schema = f"_label {df.schema[label_col].dataType.simpleString()}, _planned bigint, _n bigint, _quota bigint"
    join_condition = F.expr(f"{quoted(label_col)} <=> _label AND _bucket = _planned")
    joined_df = bucketed_df.join(
        F.broadcast(create_local_df(df.sparkSession, quotas, schema)),
        join_condition,
        "left",
    )

    whole_buckets_df = joined_df.filter("_quota <=> _n").selectExpr(
        *columns, f"if(_quota > 0, '{TEST}', '{TRAIN}') AS side"
    )
    split_buckets_df = joined_df.filter("_quota < _n")
    order_by = [key_hash, F.xxhash64(*columns)]
    if all(n <= MAX_WINDOW_ROWS for *_, n, quota in quotas if quota < n):
        bucket_window = Window.partitionBy("_label", "_bucket").orderBy(order_by)
        ranked_df = split_buckets_df.withColumn(
            "_turn", F.row_number().over(bucket_window)
        )
    else:
        ranked_df = with_rank(
            reliable_checkpoint(split_buckets_df),
            ["_label", "_bucket"],
            order_by,
            "_turn",
        )
    side_expr = f"if(CAST(_turn AS decimal(19)) * CAST(_quota AS decimal(18)) % _n < _quota, '{TEST}', '{TRAIN}') AS side"
    return whole_buckets_df.union(ranked_df.selectExpr(*columns, side_expr))


def _test_quotas(
    bucket_sizes: dict[int, int], test_fraction: Fraction
) -> Iterator[tuple[int, int, int]]:
    """Yield (bucket, bucket size, test row count) for each of a label's buckets that contributes test rows."""

    def get_test_size(n: int) -> int:
        return math.floor(test_fraction * n + Fraction(1, 2))

    n_rows = sum(bucket_sizes.values())
    skew_threshold = 32 + 4 * (n_rows >> _BUCKET_BITS)
    n_target = get_test_size(n_rows)
    n_seen = 0
    n_assigned = 0
    for bucket, n in sorted(
        bucket_sizes.items(), key=lambda item: (item[1] <= skew_threshold, item[0])
    ):
        n_seen += n
        quota = (
            get_test_size(n_seen) - n_assigned
            if n > skew_threshold
            else min(n, n_target - n_assigned)
        )
        n_assigned += quota
        if quota:
            yield bucket, n, quota


def hash_split(
    df: DataFrame, key_col: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``side`` from a hash of the key. Needs no shuffle and is stable as data grows, but sizes are approximate."""
    scaled_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), quoted(key_col)), 11
    ) / float(2**53)
    return df.withColumn(
        "side", F.when(scaled_hash < test_fraction, TEST).otherwise(TRAIN)
    )
