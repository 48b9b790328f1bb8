"""Ranks and running aggregates for groups of any size.

A window function processes each group in a single task. These operators range-partition every group by its
sort order, process the partitions in parallel, and combine only one summary row per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yescast.runtime import reliable_checkpoint

RunningAggregate = tuple[Callable[[str], Column], Column]

# Up to this rank, Spark pushes the limit down and prunes a window's input before the shuffle.
_WINDOW_LIMIT = 1000

_COUNTER_PARTITION_BITS = 16


def sort_rows(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Sort by group and ``order_by`` into evenly sized range partitions, and checkpoint to keep the layout stable.

    The source partition ID breaks ties, so that even a heavily skewed sort key is split across partitions.
    """
    partitioned_df = df.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(*group_cols, *order_by, "_origin")
    sorted_df = partitioned_df.drop("_origin").sortWithinPartitions(
        *group_cols, *order_by
    )
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return reliable_checkpoint(sorted_df.withColumns(position_cols))


def with_row_number(
    sorted_df: DataFrame, group_cols: Sequence[str], output_col: str = "rank_no"
) -> DataFrame:
    """Add a 1-based row number within each group to the output of ``sort_rows``.

    Only a partition's first group can start in an earlier partition, so each partition needs a single offset.
    No join or shuffle is required, and only the partition ID and a hash of the group key leave the JVM.
    """
    hash_inputs = [
        expr for name in group_cols for expr in (F.isnull(name), F.col(name))
    ]
    keys = F.col("_slice"), F.xxhash64(F.lit(0), *hash_inputs)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_rows = 0
        for partition_id, group, row_numbers in _iter_batch_row_numbers(
            (batch.columns for batch in batches), {}
        ):
            n_rows += len(row_numbers)
        if n_rows:
            yield pa.record_batch(
                {
                    "slice_no": [partition_id],
                    "last": [group],
                    "n_last": row_numbers[-1:],
                    "n": [n_rows],
                }
            )

    summaries_df = sorted_df.select(*keys).mapInArrow(
        summarise_partition, "slice_no bigint, last bigint, n_last bigint, n bigint"
    )
    offsets, prev_group, offset = {}, None, 0
    for partition_id, last_group, n_last, n in sorted(summaries_df.collect()):
        offsets[partition_id] = prev_group, offset
        prev_group, offset = last_group, n_last + (
            offset if (last_group, n_last) == (prev_group, n) else 0
        )

    def assign_row_numbers(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return (
            pa.array(row_numbers)
            for *_, row_numbers in _iter_batch_row_numbers(batches, offsets)
        )

    # Mark the UDF as nondeterministic so the optimizer cannot push filters below the row numbering.
    row_number = F.arrow_udf(assign_row_numbers, "bigint").asNondeterministic()(*keys)
    return sorted_df.withColumn(output_col, row_number).drop("_slice", "_place")


def _iter_batch_row_numbers(
    batches: Iterator[Sequence[pa.Array]], offsets: Mapping[int, tuple]
) -> Iterator[tuple]:
    """Yield (partition ID, last group hash, row numbers) for each (partition ID, group hash) batch of a partition."""
    state = None
    for partition_ids, group_hashes in batches:
        partition_id, group_hashes, indices = (
            partition_ids[0].as_py(),
            group_hashes.to_numpy(),
            np.arange(len(group_hashes)),
        )
        prev_group, offset = state or offsets.get(partition_id, (None, 0))
        group_starts = np.maximum.accumulate(
            indices * np.append(False, group_hashes[1:] != group_hashes[:-1])
        )
        row_numbers = (
            indices
            - group_starts
            + 1
            + offset * (group_starts == 0) * (group_hashes[0] == prev_group)
        )
        state = group_hashes[-1], row_numbers[-1]
        yield partition_id, group_hashes[-1], row_numbers


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    output_col: str = "rank_no",
) -> DataFrame:
    """Add a 1-based row number within each group, or across all rows if ``group_cols`` is empty."""
    return with_row_number(sort_rows(df, group_cols, order_by), group_cols, output_col)


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their ``rank_no``."""
    if n <= _WINDOW_LIMIT:
        ranked_df = df.withColumn(
            "rank_no",
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
    else:
        ranked_df = with_rank(df, group_cols, order_by)
    return ranked_df.filter(F.col("rank_no") <= n)


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    partition_col: str,
    order_by: Column,
    aggregates: Mapping[str, RunningAggregate],
    *,
    inclusive: bool = True,
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running aggregates within each group, ordered by ``order_by``.

    ``partition_col`` must be non-decreasing in that order. ``aggregates`` maps each output column to a function
    (``F.sum``, ``F.max`` or ``F.min``) and its input expression. If ``inclusive`` is false, the current row is
    excluded. ``totals`` maps additional output columns to the name of an aggregate to evaluate over the whole
    group. The result is partitioned by group and ``partition_col``.
    """
    totals = totals or {}
    df = df.withColumns({name: value for name, (_, value) in aggregates.items()})
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}

    # Prepend an offset row to each partition, holding the aggregate of all preceding partitions.
    group_window = Window.partitionBy(*group_cols).orderBy(partition_col)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals_df = df.groupBy(*group_cols, partition_col).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    offsets_df = subtotals_df.select(
        *group_cols,
        partition_col,
        F.lit(True).alias("_opener"),
        *(expr.over(preceding_window).alias(name) for name, expr in agg_exprs.items()),
        *(
            agg_exprs[name].over(total_window).alias(total_col)
            for total_col, name in totals.items()
        ),
    )

    running_window = (
        Window.partitionBy(*group_cols, partition_col)
        .orderBy(F.desc_nulls_last("_opener"), order_by)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    running_exprs = agg_exprs | {total_col: F.first(total_col) for total_col in totals}
    return (
        df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(running_window) for name, expr in running_exprs.items()}
        )
        .filter("_opener IS NULL")
        .drop("_opener")
    )


def with_running_aggregates_by_counter(
    df: DataFrame,
    group_cols: Sequence[str],
    counter_col: str,
    aggregates: Mapping[str, RunningAggregate],
    *,
    inclusive: bool = True,
) -> DataFrame:
    """Add running aggregates ordered by an integer unique within its group, which caps partitions at 65,536 rows."""
    partitioned_df = df.withColumn(
        "_slice", F.shiftright(counter_col, _COUNTER_PARTITION_BITS)
    )
    return with_running_aggregates(
        partitioned_df,
        group_cols,
        "_slice",
        F.col(counter_col),
        aggregates,
        inclusive=inclusive,
    ).drop("_slice")
