"""Exact expanding median over the preceding rows of each group."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yescast.operators.columns import union_by_name
from yescast.operators.ordering import with_rank

ROWS_PER_BLOCK = 100_000


def with_preceding_median(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_col: str,
    max_group_size: int,
    block_size: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add ``earlier_median``, the median of the non-null values preceding each row, or null if there are none.

    A window function would re-sort its frame for every row, so all medians in a block are computed together.
    ``max_group_size`` is an upper bound on the rows per group. If it exceeds ``block_size``, groups are split
    into independent blocks.
    """
    if max_group_size <= block_size:
        blocks_df = df.withColumns({"_turn": F.col(order_col), "_block": F.lit(0)})
    else:
        blocks_df = with_rank(df, group_cols, [F.col(order_col)], "_turn")
        blocks_df = blocks_df.withColumn(
            "_block", F.expr(f"(_turn - 1) div {block_size}")
        )
        blocks_df = union_by_name(
            [
                blocks_df,
                _preceding_median_candidates(
                    blocks_df, group_cols, value_col, block_size
                ),
            ]
        )

    def compute_medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A block can span Arrow batches, so buffer its rows until it is complete.
        buffered = []
        for batch in batches:
            if len(block_starts := np.flatnonzero(batch["_opens"])):
                yield _with_block_medians(
                    pa.concat_batches([*buffered, batch[: block_starts[-1]]]), value_col
                )
                buffered, batch = [], batch[block_starts[-1] :]
            buffered.append(batch)
        if buffered:
            yield _with_block_medians(pa.concat_batches(buffered), value_col)

    block_window = Window.partitionBy(*group_cols, "_block").orderBy("_turn")
    sorted_df = blocks_df.withColumn("_opens", F.row_number().over(block_window) == 1)
    sorted_df = sorted_df.sortWithinPartitions(
        *group_cols, "_block", "_turn", F.desc("_opens")
    )
    medians_df = sorted_df.mapInArrow(
        compute_medians, sorted_df.schema.toNullable().add("earlier_median", "double")
    )
    return medians_df.filter("_turn IS NOT NULL").drop("_turn", "_block", "_opens")


def _preceding_median_candidates(
    blocks_df: DataFrame, group_cols: Sequence[str], value_col: str, block_size: int
) -> DataFrame:
    """For each block, return the middle ``block_size`` + 1 or 2 values of all preceding blocks.

    One block cannot shift the median outside this range, and trimming the same number of values from each end
    leaves the median unchanged. Candidates are found by bucketing values into rank bands and counting them per
    band and block.
    """
    values_df = blocks_df.select(*group_cols, "_block", value_col).dropna(
        subset=value_col
    )
    band_values_df = (
        with_rank(values_df, group_cols, [F.col(value_col)], "_rank")
        .groupBy(
            F.struct(*group_cols).alias("group"),
            F.expr(f"(_rank - 1) div {block_size} AS band"),
            "_block",
        )
        .agg(F.collect_list(value_col).alias("members"), F.count("*").alias("n"))
        .withColumnRenamed("_block", "source")
    )
    last_blocks_df = blocks_df.groupBy(F.struct(*group_cols).alias("group")).agg(
        F.max("_block").alias("last_block")
    )
    band_window = "OVER (PARTITION BY group, band ORDER BY source)"
    block_partition = "PARTITION BY group, _block"
    candidate_bands_df = (
        band_values_df.join(last_blocks_df, "group")
        .selectExpr(
            "*",
            f"sum(n) {band_window} AS held",
            f"coalesce(lead(source) {band_window}, last_block) AS held_until",
        )
        .filter("source < held_until")
        .selectExpr(
            "group",
            "band",
            "held",
            "explode(sequence(source + 1, held_until)) AS _block",
        )
        .selectExpr(
            "*", f"sum(held) OVER ({block_partition} ORDER BY band) - held AS below"
        )
        .selectExpr("*", f"sum(held) OVER ({block_partition}) AS total")
        .selectExpr("*", f"greatest((total - {block_size} - 1) div 2, 0) AS left_out")
        .filter("below + held > left_out AND below < total - left_out")
    )
    return (
        candidate_bands_df.join(band_values_df, ["group", "band"])
        .filter("source < _block")
        .withColumn("member", F.explode("members"))
        .selectExpr(
            "*",
            f"below + row_number() OVER ({block_partition}, band ORDER BY member) AS place",
        )
        .filter("place > left_out AND place <= total - left_out")
        .select("group.*", "_block", F.col("member").alias(value_col))
    )


def _with_block_medians(batch: pa.RecordBatch, value_col: str) -> pa.RecordBatch:
    """Add ``earlier_median`` to a batch of complete, contiguous blocks."""
    values, is_block_start = (np.asarray(batch[name]) for name in (value_col, "_opens"))
    is_present = ~np.isnan(values)
    ends = np.cumsum(is_present) - is_present
    starts = np.maximum.accumulate(ends * is_block_start)
    has_preceding = ends > starts
    medians = np.zeros(len(batch))
    starts = starts[has_preceding]
    ends = ends[has_preceding]
    middle_values = _nth_smallest(
        values[is_present],
        starts,
        ends,
        np.stack([ends - starts - 1, ends - starts]) // 2,
    )
    medians[has_preceding] = np.where(
        middle_values[0] == middle_values[1],
        middle_values[0],
        middle_values.sum(axis=0) / 2,
    )
    return batch.append_column("earlier_median", pa.array(medians, mask=~has_preceding))


def _nth_smallest(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, n: np.ndarray
) -> np.ndarray:
    """Compute ``sorted(values[start:end])[n]`` for many ranges at once, resolving ranks bit by bit (wavelet matrix)."""
    order = np.argsort(values)
    ranks = np.argsort(order)
    for bit in reversed(range(max(1, len(values).bit_length()))):
        is_zero = ranks >> bit & 1 == 0
        zeros_before = np.append(0, np.cumsum(is_zero))
        n_zeros = zeros_before[ends] - zeros_before[starts]
        one_offsets = zeros_before[-1] + np.arange(len(zeros_before)) - zeros_before
        starts, ends = (
            np.where(n < n_zeros, zeros_before[bound], one_offsets[bound])
            for bound in (starts, ends)
        )
        n, ranks = np.where(n < n_zeros, n, n - n_zeros), np.append(
            ranks[is_zero], ranks[~is_zero]
        )
    return values[order[ranks[starts]]]
