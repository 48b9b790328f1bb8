"""A Parquet table that supports streaming upserts with exactly-once semantics per batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yescast.operators.lookup import broadcast_if_small
from yescast.sources.files import SharedPath

BATCH_ID = "batch_id"

# Changes are compacted into a new snapshot once this many batches have accumulated and they total at least this
# fraction of the previous snapshot's size. This keeps the rewrite cost proportional to the volume of new data.
_MIN_BATCHES_TO_COMPACT = 10
_MIN_FRACTION_TO_COMPACT = 0.2


class MergeSpec(NamedTuple):
    """Specification for merging rows with the same ``keys`` into a single row.

    ``reduce`` must return the same result even if some input rows were already merged. Its input includes the
    ``batch_id`` column, which it must preserve.
    """

    keys: Sequence[str]
    reduce: Callable[[DataFrame], DataFrame]


class MergedTable:
    """A merge-on-read table: each batch adds a folder of changes, which readers merge with the latest snapshot.

    Without a ``merge_spec``, the table is append-only and needs no snapshots. Superseded snapshots and changes are
    retained so that in-progress reads do not fail.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge_spec: MergeSpec | None = None,
        compaction_interval: int = _MIN_BATCHES_TO_COMPACT,
    ) -> None:
        self._spark = spark
        self._merge = merge_spec
        self._fold_after = compaction_interval
        self._schema = StructType.fromDDL(f"{schema}, {BATCH_ID} bigint")
        self._changes = SharedPath(spark, folder) / "changes"
        self._snapshots = SharedPath(spark, folder) / "snapshots"

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently, skipping the write if it was already committed before a restart."""
        batch_path = self._changes / batch_folder_name(batch_id)
        if batch_path.exists():
            # The batch must still be evaluated, or the stream's state store will not advance to this batch.
            batch_df.write.format("noop").mode("append").save()
            return
        with batch_path.written_whole() as staging_uri:
            batch_df.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint")).select(
                self._schema.names
            ).write.parquet(staging_uri)
        if self._merge and self._is_time_to_fold():
            with (
                self._snapshots / batch_folder_name(batch_id)
            ).written_whole() as staging_uri:
                self._merged().write.parquet(staging_uri)

    def batch(self, batch_id: int) -> DataFrame | None:
        """Return the rows written by a batch, or None if it has not been committed."""
        batch_path = self._changes / batch_folder_name(batch_id)
        return self._scan([batch_path]).drop(BATCH_ID) if batch_path.exists() else None

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._merged().drop(BATCH_ID)

    def _merged(self) -> DataFrame:
        """Merge changed keys into the latest snapshot. Unchanged rows avoid a shuffle if few keys changed."""
        snapshot_paths, change_paths = self._current_parts()
        if not (change_paths and self._merge):
            return self._scan(snapshot_paths + change_paths)
        if not snapshot_paths:
            return self._merge.reduce(self._scan(change_paths)).select(
                self._schema.names
            )
        snapshot_df = self._scan(snapshot_paths)
        changes_df = self._scan(change_paths)
        key = F.struct(*self._merge.keys)
        changed_keys_df = broadcast_if_small(
            changes_df.select(key.alias("_key")).distinct()
        )
        unmatched_df, matched_df = (
            snapshot_df.join(changed_keys_df, key == F.col("_key"), how)
            for how in ("left_anti", "left_semi")
        )
        return unmatched_df.unionByName(
            self._merge.reduce(matched_df.union(changes_df))
        )

    def _scan(self, paths: list[SharedPath]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(path.uri for path in paths)
        )

    def _current_parts(self) -> tuple[list[SharedPath], list[SharedPath]]:
        """Return the paths of the latest snapshot, if any, and of the changes written after it."""
        latest_snapshot = self._snapshots.names()[-1:]
        pending_changes = [
            name
            for name in self._changes.names()
            if not latest_snapshot or name > latest_snapshot[0]
        ]
        return [self._snapshots / name for name in latest_snapshot], [
            self._changes / name for name in pending_changes
        ]

    def _is_time_to_fold(self) -> bool:
        snapshot_paths, change_paths = self._current_parts()
        if len(change_paths) % self._fold_after:
            return False
        return sum(
            path.size() for path in change_paths
        ) >= _MIN_FRACTION_TO_COMPACT * sum(path.size() for path in snapshot_paths)


def batch_folder_name(batch_id: int) -> str:
    """Return a zero-padded folder name that sorts in batch order."""
    return f"batch_{batch_id:012d}"


def max_row_per_key(keys: list[str], *order_cols: str) -> MergeSpec:
    """Return a merge spec that keeps the maximum row per key, comparing ``order_cols`` and then the other columns."""

    def select_max_rows(df: DataFrame) -> DataFrame:
        tiebreak_cols = [
            name for name in df.columns if name not in (*keys, *order_cols)
        ]
        return (
            df.groupBy(*keys)
            .agg(F.max(F.struct(*order_cols, *tiebreak_cols)).alias("row"))
            .select(*keys, "row.*")
        )

    return MergeSpec(keys, select_max_rows)
