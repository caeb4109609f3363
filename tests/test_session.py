"""Tests for scratch directories, checkpointing and concurrent Spark actions."""

from types import SimpleNamespace

import pytest

from leadloom.session import (
    materialize,
    run_concurrently,
    new_scratch_path,
    get_shared_folder,
)


def make_stub_session(master, checkpoint_dir=None):
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    cluster_session = make_stub_session("yarn", "hdfs:///shared/")
    paths = {new_scratch_path(cluster_session, "work") for _ in range(2)}
    assert len(paths) == 2 and all(path.startswith("hdfs:///shared/") for path in paths)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session(master))


def test_local_session_falls_back_to_single_temp_dir():
    local_session = make_stub_session("local[4]")
    assert get_shared_folder(local_session) == get_shared_folder(local_session)


def test_materialize_truncates_lineage(spark):
    df = materialize(spark.range(5).selectExpr("uuid() AS drawn"))
    assert "ReliableCheckpointRDD" in df.rdd.toDebugString().decode()


def test_run_concurrently_returns_results_by_name_and_propagates_exceptions(spark):
    assert run_concurrently(
        spark, {"a": spark.range(2).count, "b": spark.range(3).count}
    ) == {"a": 2, "b": 3}
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"fine": lambda: 1, "broken": lambda: 1 / 0})
