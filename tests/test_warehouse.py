"""Tests for catalog tables, the feature table build, dataset sources, sampling and profiling."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, get_executed_plan, run_query
from yescast.jobs import feature_tables
from yescast.operators.profile import profile_empty_values, profile_columns
from yescast.operators.sampling import random_sample
from yescast.operators.summary import summarise_full_table
from yescast.plans import warehouse
from yescast.plans.warehouse_sql import column_counts
from yescast.runtime import create_local_df
from yescast.sources import catalog
from yescast.sources.tables import load_table, read_table, register_table


@pytest.fixture
def schema(spark):
    return catalog.create_unique_schema(spark, "test")


@pytest.mark.parametrize(
    ("existed", "skip", "drop", "outcome", "content"),
    [
        *(
            (False, skip, drop, "created", "new")
            for skip in (False, True)
            for drop in (False, True)
        ),
        (True, False, True, "replaced", "new"),
        (True, True, True, "replaced", "new"),
        (True, True, False, "skipped", "old"),
    ],
)
def test_create_table_policies(spark, schema, existed, skip, drop, outcome, content):
    if existed:
        catalog.create_table(spark, schema, "t", "SELECT 'old' AS before")
    script = "-- a comment\nSELECT 'new' AS after; -- and another"
    assert (
        catalog.create_table(
            spark, schema, "t", script, skip_if_exists=skip, drop_if_exists=drop
        )
        == outcome
    )
    assert_same_rows(spark.table(f"{schema}.t"), [(content,)])
    assert catalog.list_tables(spark, schema).count() == 1


def test_create_table_preserves_existing_table_on_error(spark, schema):
    catalog.create_table(spark, schema, "t", "SELECT 1 AS n")
    with pytest.raises(catalog.TableExistsError):
        catalog.create_table(
            spark,
            schema,
            "t",
            "SELECT 2 AS n",
            skip_if_exists=False,
            drop_if_exists=False,
        )
    with pytest.raises(PySparkException):
        catalog.create_table(spark, schema, "t", "SELECT 1 / id AS n FROM range(1)")
    assert_same_rows(spark.table(f"{schema}.t"), [(1,)])


def test_create_table_supports_ctas_and_self_referencing_scripts(spark, schema):
    ctas_script = f"CREATE TABLE {schema}.t USING parquet AS SELECT 1 AS n"
    assert (
        catalog.create_table(spark, schema, "t", ctas_script, script_creates_table=True)
        == "created"
    )
    assert (
        catalog.create_table(spark, schema, "t", ctas_script, script_creates_table=True)
        == "replaced"
    )
    catalog.create_table(spark, schema, "t", f"SELECT n + 1 AS n FROM {schema}.t")
    assert_same_rows(spark.table(f"{schema}.t"), [(2,)])


def test_list_tables_and_table_exists(spark, schema):
    other_schema = catalog.create_unique_schema(spark, "test")
    name = f"only_in_{schema}"
    for table in (name, "gone"):
        catalog.create_table(spark, schema, table, "SELECT 1 AS n")
    spark.sql(f"CREATE VIEW {schema}.seen AS SELECT 1 AS n")
    spark.range(1).createOrReplaceTempView("passing")
    for table in ("gone", "never_there"):
        catalog.drop_table(spark, schema, table)

    expected = [(schema, name, "BASE TABLE"), (schema, "seen", "VIEW")]
    assert_same_rows(catalog.list_tables(spark, schema), expected)
    assert set(expected) <= set(map(tuple, catalog.list_tables(spark).collect()))
    assert catalog.table_exists(spark, name, schema) and catalog.table_exists(
        spark, name
    )
    assert not catalog.table_exists(
        spark, name, other_schema
    ) and not catalog.table_exists(spark, name, "no_such_schema")
    assert not catalog.table_exists(spark, "passing") and not catalog.table_exists(
        spark, "gone", schema
    )


def test_read_table_applies_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    register_table(spark, tiny_dir, "sponsorships")
    plan = get_executed_plan(
        read_table(spark, "sponsorships", "status = 'accepted'").select("campaign_id")
    )
    assert (
        "EqualTo(status,accepted)" in plan
        and "struct<campaign_id:bigint,status:string>" in plan
    )
    assert (
        read_table(spark, "sponsorships", " ", 0).count()
        == spark.table("sponsorships").count()
    )


def test_build_tables_handles_selection_force_and_missing_scripts(
    spark, schema, tmp_path
):
    (tmp_path / "base.sql").write_text("SELECT 1 AS n")
    (tmp_path / "after.sql").write_text(f"SELECT * FROM {schema}.base")
    config = feature_tables.BuildConfig(
        schema, ["base.sql"], create_all=False, scripts_folder=str(tmp_path)
    )
    with pytest.raises(FileNotFoundError):
        feature_tables.build_tables(spark, replace(config, tables=["base", "absent"]))
    assert feature_tables.build_tables(spark, config) == {"base": "created"}
    create_all_config = replace(config, create_all=True, force=False)
    assert feature_tables.build_tables(spark, create_all_config) == {
        "base": "skipped",
        "after": "created",
    }
    assert feature_tables.build_tables(spark, config) == {"base": "replaced"}


@pytest.mark.parametrize("folder", ["small_dir", "rough_dir", "empty_dir"])
def test_build_job_summarises_table_samples(spark, request, capsys, folder):
    data_dir = request.getfixturevalue(folder)
    rows = warehouse.build_feature_tables_job(spark, data_dir).collect()
    exact_counts = {
        name: (n, n_unique, n_empty)
        for _, name, _, n, _, n_unique, n_empty in _query_column_counts(
            data_dir, "sponsorships"
        )
    }
    assert len(rows) == 2 * len(exact_counts)
    for row in rows:
        n, n_unique, n_empty = exact_counts[row.column_name]
        assert row.table_rows == (
            n if row.table_name == "sponsorships_full" else min(n, 10)
        )
        assert row.sample_rows == min(row.table_rows, 10_000) and row.n_unique <= min(
            n_unique, row.sample_rows
        )
        if n and row.table_rows == n:
            assert row.empty_fraction == pytest.approx(
                n_empty / n, abs=0.03 if n > 10_000 else 0
            )
    assert capsys.readouterr().out.count("| cardinality_fraction |") == 2


def test_markdown_summary_escapes_cell_values(spark):
    df = create_local_df(spark, [(2, "a|b\nc"), (1, None)], "at int, text string")
    lines = (
        summarise_full_table(df, "s", "t", ["text"], latest_by="at")
        .markdown()
        .splitlines()
    )
    assert lines[0] == f"s.{'t':30}: {2:12} rows"
    assert lines[2:7] == [
        "|  | text |",
        "| --- | --- |",
        "| row |  |",
        "| row | a\\|b c |",
        "| ... | ... |",
    ]


def test_table_sample_matches_source_distribution(spark, small_dir):
    source_rows = load_table(spark, small_dir, "sponsorships").collect()
    sample = warehouse.random_table_sample(spark, small_dir).collect()
    assert len(sample) == 10_000 and not Counter(sample) - Counter(source_rows)
    for key_fn in (
        lambda row: row.status,
        lambda row: row.campaign_id,
        lambda row: f"{row.loaded_at:%Y%m}",
    ):
        sample_counts = Counter(map(key_fn, sample))
        for value, n in Counter(map(key_fn, source_rows)).items():
            assert sample_counts[value] / len(sample) == pytest.approx(
                n / len(source_rows), abs=0.03
            )


def test_random_sample_is_uniform_across_partitions_and_returns_small_tables_in_full(
    spark,
):
    sample_counts = Counter(
        row.id // 50_000
        for row in random_sample(spark.range(0, 500_000, numPartitions=10)).collect()
    )
    assert all(
        abs(sample_counts[partition_id] - 1000) < 130 for partition_id in range(10)
    )
    assert [random_sample(spark.range(n)).count() for n in (0, 7, 10_000, 10_001)] == [
        0,
        7,
        10_000,
        10_000,
    ]


def test_profile_rounds_half_to_even_and_flags_only_above_95_percent(spark):
    df = spark.range(2000).selectExpr(
        "if(id < 1, 0, 1) AS `a.b`",
        "if(id < 3, '', ' ') AS c",
        "int(id >= 1900) AS d",
        "int(id >= 1901) AS e",
    )
    assert_same_rows(
        profile_columns(df).select("column_name", "empty_fraction", "is_mostly_empty"),
        [
            ("a.b", 0.0, False),
            ("c", 0.002, False),
            ("d", 0.95, False),
            ("e", 0.95, True),
        ],
    )


def test_profiles_treat_nan_as_null_and_signed_zeros_as_equal(spark):
    df = create_local_df(
        spark,
        [(0.0, False), (-0.0, False), (math.nan, True), (None, None)],
        "x double, y boolean",
    )
    expected = [("x", 4, 2), ("y", 1, 3)]
    assert_same_rows(
        profile_columns(df).select("column_name", "n_empty", "n_unique"), expected
    )
    approx_df = profile_empty_values(df, estimate_unique=True)
    assert_same_rows(
        approx_df.select("column_name", "n_empty", "n_unique_estimate"), expected
    )


@pytest.mark.parametrize("folder", ["small_dir", "rough_dir", "empty_dir"])
def test_approx_profile_matches_exact_profile_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    estimates = {
        (row[0], row[1]): row
        for row in warehouse.column_profile_approx(spark, data_dir).collect()
    }
    exact_counts = [
        row
        for table in warehouse.PROFILED_TABLES
        for row in _query_column_counts(data_dir, table)
    ]
    assert len(estimates) == len(exact_counts)
    for table, column, _, n, _, n_unique, n_empty in exact_counts:
        row = estimates[table, column]
        assert (row.n, row.n_empty, row.is_mostly_empty) == (
            n,
            n_empty,
            n_empty > 0.95 * n,
        )
        assert (
            abs(row.n_unique_estimate - n_unique) <= max(0.05 * n_unique, 2)
            and row.n_unique_estimate <= n
        )


def _query_column_counts(data_dir: str, table: str) -> list[tuple]:
    return run_query(data_dir, column_counts(table))
