"""Test helpers for comparing results with expected rows or with DuckDB queries over the same Parquet tables."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet file in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def run_query(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.execute(sql).fetchall()
        assert result_df.columns == [column[0] for column in connection.description]
    assert_same_rows(result_df, expected)


def assert_same_rows(actual: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert that rows match in any order, including duplicate counts. Floats are compared with a tolerance."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert got == wanted or _is_close(got, wanted), f"{got} is not {wanted}"
    assert len(actual) == len(expected)


def read_csv_folder(folder: Path) -> tuple[list[str], list[list[str]]]:
    """Read all CSV files in `folder` in filename order and return their shared header and combined records."""
    files = [
        list(csv.reader(path.read_text().splitlines(keepends=True)))
        for path in sorted(folder.glob("*.csv"))
    ]
    assert len({tuple(lines[0]) for lines in files}) == 1
    return files[0][0], [record for lines in files for record in lines[1:]]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark configuration. A value of None unsets the key."""

    def apply_conf(wanted: dict[str, object]) -> None:
        for key, value in wanted.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

    original_conf = {key: spark.conf.get(key, None) for key in values}
    apply_conf(values)
    try:
        yield
    finally:
        apply_conf(original_conf)


@contextmanager
def treated_as_large(spark: SparkSession) -> Iterator[None]:
    """Simulate large inputs by forcing many partitions, small slices and shuffle joins."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.files.maxPartitionBytes": 16_000,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
    }
    with settings(spark, conf_overrides), pytest.MonkeyPatch.context() as patch:
        patch.setattr("yescast.operators.curves.ROWS_PER_SLICE", 35)
        patch.setattr("yescast.operators.lookup.MAX_BROADCAST_BYTES", 0)
        patch.setattr("yescast.operators.sampling.MAX_WINDOW_ROWS", 100)
        yield


def _sort_key(value):
    if isinstance(value, tuple | list):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.11g}"))
    return (0, 0) if value is None else (1, value)


def _is_close(got, wanted) -> bool:
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
