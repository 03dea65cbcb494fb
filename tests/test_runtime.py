"""Tests for scratch directories, failure handling in concurrent actions, and batch caching."""

from types import SimpleNamespace

import pytest

from palitan import runtime


def make_session_without_checkpoint_dir(master):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={}), checkpoint_dirs


def test_scratch_dirs_use_configured_shared_dir(spark, tmp_path):
    session = SimpleNamespace(
        conf={runtime.CHECKPOINT_SETTING: f"{tmp_path}/"},
        sparkContext=spark.sparkContext,
    )
    assert runtime.create_scratch_dir(spark, "test").startswith(
        runtime.get_shared_dir(spark)
    )
    assert runtime.get_shared_dir(session) == str(tmp_path)


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://example.invalid", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_shared_dir(master):
    session, checkpoint_dirs = make_session_without_checkpoint_dir(master)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_dir(session)
    assert not checkpoint_dirs


def test_local_session_gets_default_checkpoint_dir():
    session, checkpoint_dirs = make_session_without_checkpoint_dir("local[2]")
    assert [runtime.get_shared_dir(session)] == checkpoint_dirs


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_small_batch_is_cached_in_one_partition_and_preserves_config(spark):
    config_key = "spark.sql.inMemoryColumnarStorage.compressed"
    with runtime.cached_batch(
        spark.range(1_000).selectExpr("id % 500 AS k").distinct()
    ) as batch:
        assert batch.count() == 500
        assert batch.rdd.getNumPartitions() == 1
        assert spark.conf.get(config_key) == "true"
    assert not batch.storageLevel.useMemory
