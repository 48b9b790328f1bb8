"""I/O helpers for Parquet tables and catalog tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from yescast.schema import TABLE_SCHEMAS


def get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a standard table with its declared schema, avoiding file reads for schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def register_table(spark: SparkSession, data_dir: str, name: str) -> None:
    """Register a standard table as a temporary view for SQL scripts and ``read_table``."""
    load_table(spark, data_dir, name).createOrReplaceTempView(name)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(
    spark: SparkSession,
    name: str,
    where: str | None = None,
    limit: int | None = None,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Read a catalog table or view. An empty predicate keeps all rows, and a limit of 0 means no limit.

    Without ``order_by``, the rows selected by ``limit`` are nondeterministic.
    """
    df = spark.table(name)
    if where and where.strip():
        df = df.filter(where)
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(limit) if limit else df
