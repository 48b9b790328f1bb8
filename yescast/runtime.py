"""Spark runtime utilities: session setup, shared storage and size limits on collected results."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import lru_cache
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")
R = TypeVar("R")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Streams keep state for every row they have seen, so the state must be able to exceed available memory.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Tracking the state row count would cost an extra lookup per new row.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **STATE_STORE_DEFAULTS,
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen for stages that exceed this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The rest of Spark's storage memory is reserved for running tasks and broadcasts.
_CACHE_FRACTION = 0.8

_cache_reservations: list[int] = []
_cache_freed = threading.Condition()


def session_builder(app_name: str = "yescast") -> SparkSession.Builder:
    """Return a builder with the recommended settings, leaving the master and resource sizing to the deployment."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_DEFAULTS)


def get_session() -> SparkSession:
    """Return the active session unchanged, or create one with the recommended settings."""
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone the session with config overrides, for settings that cannot be passed as per-read options."""
    new_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | dict(overrides)
    ).items() - new_session.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark.sql."):
            new_session.conf.set(key, value)
    return new_session


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder. On a cluster, a folder on the
    machines' own disks is refused.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_on_one_machine(spark):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="yescast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    require_shared(spark, folder)
    return folder


def is_on_one_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


@lru_cache(maxsize=64)
def require_shared(spark: SparkSession, folder: str) -> None:
    """Raise if a ``file:`` directory is not shared by all executors, since node-local writes are silently lost.

    The check writes one row per core and verifies that all rows can be read back.
    """
    if is_on_one_machine(spark):
        return
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if (
        path.getFileSystem(spark._jsc.hadoopConfiguration()).getUri().getScheme()
        == "file"
    ):
        probe_path = f"{folder.rstrip('/')}/{unique_name('_probe')}"
        n_tasks = spark.sparkContext.defaultParallelism
        spark.range(0, n_tasks, numPartitions=n_tasks).write.parquet(probe_path)
        if (
            spark.read.schema("id bigint")
            .option("ignoreMissingFiles", True)
            .parquet(probe_path)
            .count()
            != n_tasks
        ):
            raise ValueError(
                f"Not every executor can reach {folder}; use a shared mount, HDFS or an object store"
            )


def get_configured_limit(name: str, default: int) -> int:
    """Return the size limit configured by ``spark.yescast.<name>``, or ``default`` if it is unset."""
    spark = SparkSession.getActiveSession()
    return (
        int(spark.conf.get(f"spark.yescast.{name}", str(default))) if spark else default
    )


def unique_name(prefix: str) -> str:
    """Generate a directory, schema or table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def unique_shared_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{unique_name(prefix)}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, preserving its partitions, so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def n_cores(spark: SparkSession) -> int:
    """Return the cluster's parallelism, using the shuffle partition count as a floor since executors may still be registering."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores. Use before expensive per-row operations."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


def sketch_merge_salt() -> Column:
    """Return a salt key that spreads partial sketch merges over up to 128 tasks before the final single-task merge."""
    return (F.spark_partition_id() % 128).alias("_lane")


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small result, raising if it exceeds ``max_rows`` rather than truncating or exhausting driver memory."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"More than {max_rows:,} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples. Arrow embeds them in the plan, so reading them triggers no Spark job."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def parallel_map(
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``func`` to all items concurrently so that their Spark jobs share the cluster."""
    items = list(items)
    if len(items) <= 1:
        return [func(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results."""
    return parallel_map(spark, lambda step: step(), steps)


def get_cache_capacity_bytes(spark: SparkSession) -> int:
    """Return the cluster's current in-memory cache capacity in bytes."""
    executors = spark._jsc.sc().statusTracker().getExecutorInfos()
    return int(
        _CACHE_FRACTION
        * sum(executor.totalOnHeapStorageMemory() for executor in executors)
    )


@contextmanager
def room_in_cache(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Reserve ``n_bytes`` of cache, blocking until there is enough capacity or no other reservations remain."""
    with _cache_freed:
        _cache_freed.wait_for(
            lambda: not _cache_reservations
            or sum(_cache_reservations) + n_bytes <= get_cache_capacity_bytes(spark)
        )
        _cache_reservations.append(n_bytes)
    try:
        yield
    finally:
        with _cache_freed:
            _cache_reservations.remove(n_bytes)
            _cache_freed.notify_all()


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the tables' timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)
