"""Tests for shared storage, recovery from executor loss and size limits on collected results."""

from __future__ import annotations

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_same_rows, get_executed_plan, settings
from yescast.models.store import ModelStore
from yescast.operators.categories import estimate_top_values
from yescast.operators.profile import profile_empty_values
from yescast.plans import evaluation, lists
from yescast.runtime import (
    CHECKPOINT_SETTING,
    collect_bounded,
    unique_shared_path,
    get_shared_folder,
    parallel_map,
)
from yescast.sources.files import SharedPath
from yescast.sources.results import write_csv


def mock_session_without_dir(master: str) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = master
    return spark


def test_shared_paths_are_unique_and_under_checkpoint_dir(spark):
    first = unique_shared_path(spark, "x")
    second = unique_shared_path(spark, "x")
    assert first != second and first.startswith(spark.conf.get(CHECKPOINT_SETTING))


def test_only_local_session_falls_back_to_temp_dir():
    local_session = mock_session_without_dir("local[2]")
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(
        get_shared_folder(local_session)
    )
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_folder(mock_session_without_dir("yarn"))


@pytest.mark.parametrize(
    "plan",
    [
        evaluation.assign_tiers,
        evaluation.precision_recall_curve,
        lists.join_list_features,
    ],
)
def test_plans_using_sampling_or_salting_are_stable_after_executor_loss(
    spark, many_partitions, rough_dir, plan
):
    result_df = plan(spark, rough_dir)
    expected = result_df.collect()

    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)
    assert_same_rows(result_df, expected)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="More than 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_parallel_map_preserves_order_and_propagates_errors(spark):
    assert parallel_map(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        parallel_map(spark, lambda n: 1 / n, [1, 0])


def test_failed_atomic_write_leaves_no_partial_output(spark, tmp_path):
    parent = SharedPath(spark, str(tmp_path))
    with pytest.raises(OSError, match="made up"), (
        parent / "out"
    ).written_whole() as staging_path:
        spark.range(1).write.parquet(staging_path)
        raise OSError("made up for the test")
    assert parent.names() == []


def test_cluster_write_rejects_directory_not_shared_by_executors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("yescast.runtime.is_on_one_machine", lambda _: False)
    write_csv(spark.range(1), str(tmp_path / "shared" / "out"))

    # Simulate executors writing to their local disks, where the driver cannot see the output.
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: original_parquet(spark.range(0).write, path),
    )
    with pytest.raises(ValueError, match="Not every executor"):
        write_csv(spark.range(1), str(tmp_path / "unshared" / "out"))


def test_spark_conf_overrides_limit(spark, tiny_dir):
    with settings(spark, {"spark.yescast.maxModels": 2}), pytest.raises(
        ValueError, match="More than 2 stored"
    ):
        ModelStore(spark, tiny_dir)


def test_sketches_are_merged_in_two_stages(spark, monkeypatch):
    df, plans = spark.range(1000, numPartitions=4), []
    original_first = type(df).first
    monkeypatch.setattr(
        type(df),
        "first",
        lambda self: plans.append(get_executed_plan(self)) or original_first(self),
    )
    estimate_top_values(df, {"id": 3})
    plans.append(get_executed_plan(profile_empty_values(df, estimate_unique=True)))
    assert [re.findall(r"Exchange (\w+)", plan) for plan in plans] == [
        ["SinglePartition", "hashpartitioning"]
    ] * 2
