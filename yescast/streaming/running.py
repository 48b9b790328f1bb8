"""Helpers for starting streaming queries and deduplicating streams."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from yescast.runtime import STATE_STORE_DEFAULTS, is_on_one_machine

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def start(
    stream_df: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``on_batch`` for each micro-batch, resuming from the checkpoint in ``folder``.

    With a trigger ``interval`` such as '1 minute', the query runs indefinitely. Otherwise it stops after processing
    all available data.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with _use_state_store_defaults(stream_df.sparkSession):
        return writer.option("checkpointLocation", f"{folder}/progress").start()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows no matter how late they arrive. There is no watermark, so state never expires.

    Spark shuffles all duplicates of a row to the same state partition. Deduplicating each Arrow batch first
    prevents a heavily duplicated row from causing task skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(
        deduplicate_batches, stream_df.schema.toNullable()
    ).dropDuplicates()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the recommended state store settings, without overriding any already set on the session.

    Spark's default state store keeps all state on the heap. Adaptive query execution never coalesces state
    partitions, so a local session uses one per core to avoid committing 200 state stores for every batch.
    """
    defaults = dict(STATE_STORE_DEFAULTS)
    if is_on_one_machine(spark):
        defaults[_PARTITIONS_SETTING] = spark.sparkContext.defaultParallelism
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
