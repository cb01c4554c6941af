"""Tests for scratch storage of intermediate tables."""

from types import SimpleNamespace

import pytest

from bizhours import folders
from bizhours.scratch import (
    materialize,
    release,
    new_scratch_path,
    materialize_temporarily,
)
from tests.helpers import assert_rows_equal


def make_stub_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(monkeypatch):
    monkeypatch.setattr(folders, "own_folder", lambda spark, parent: f"{parent}/own")
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    first_path, second_path = (
        new_scratch_path(cluster_session, "step") for _ in range(2)
    )
    assert (
        first_path.startswith("hdfs:///shared/own/step-") and first_path != second_path
    )


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_stub_session("yarn", {}), "step")


def test_materialized_df_is_unaffected_by_source_changes(spark, tmp_path):
    source = tmp_path / "source.txt"
    source.write_text("before")
    df = materialize(spark.read.text(str(source)))
    source.write_text("after")
    assert_rows_equal(df, [("before",)])


def test_temporary_materialization_is_deleted_on_context_exit(spark):
    with materialize_temporarily(spark.range(2, numPartitions=1)) as df:
        assert_rows_equal(df, [(0,), (1,)])
        scratch_dir = df.inputFiles()[0].rpartition("/")[0]
        assert folders.glob_paths(spark, scratch_dir, "*.parquet")
    assert not folders.glob_paths(spark, scratch_dir, "*.parquet")


def test_only_scratch_tables_can_be_released(spark, tmp_path):
    df = materialize(spark.range(2))
    scratch_dir = df.inputFiles()[0].rpartition("/")[0]
    release(df)
    assert not folders.exists(spark, scratch_dir)
    with pytest.raises(ValueError, match="not a scratch path"):
        folders.delete_app_path(spark, str(tmp_path))
