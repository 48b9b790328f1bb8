"""Replay a stored table through a streaming job to backfill its output tables or test restart recovery."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yescast.operators.sampling import SEED
from yescast.runtime import unique_shared_path
from yescast.sources.files import SharedPath


class TableReplay:
    """Replay all rows of a table, unchanged, by splitting them into chunks that are moved into a watched folder.

    Rows are assigned to chunks at random unless ``chunk_index`` gives each row's zero-based chunk.
    """

    def __init__(
        self, df: DataFrame, n_chunks: int = 3, chunk_index: Column | None = None
    ) -> None:
        spark = df.sparkSession
        folder = SharedPath(spark, unique_shared_path(spark, "replay"))
        self._outbox = folder / "outbox"
        self._inbox = folder / "inbox"
        chunk_index = (
            F.floor(F.rand(SEED) * n_chunks) if chunk_index is None else chunk_index
        )
        chunked_df = df.withColumn("delivery", chunk_index)
        chunked_df.write.partitionBy("delivery").parquet(self._outbox.uri)
        self._waiting = [f"delivery={i}" for i in range(n_chunks)]
        self._inbox.make_folder()

        n_files = sum(len((self._outbox / name).names()) for name in self._waiting)
        options = {
            "maxFilesPerTrigger": max(1, math.ceil(n_files / n_chunks)),
            "recursiveFileLookup": True,
        }
        self.stream = (
            spark.readStream.schema(df.schema)
            .options(**options)
            .parquet(self._inbox.uri)
        )

    def deliver(self, n_chunks: int | None = None) -> DataFrame:
        """Move the next ``n_chunks`` chunks (default: all remaining) into the watched folder and return the stream."""
        next_chunks = self._waiting[:n_chunks]
        for name in next_chunks:
            if (self._outbox / name).exists():
                (self._outbox / name).move_to(self._inbox / name.replace("=", "_"))
        self._waiting = self._waiting[len(next_chunks) :]
        return self.stream
