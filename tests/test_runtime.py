"""Tests for the Spark session utilities shared by all jobs."""

from types import SimpleNamespace

import pytest

from lakepub.errors import InvalidJobError
from lakepub.runtime import collect_bounded, session_settings
from lakepub.scratch import materialize, get_shared_dir, materialization_scope
from lakepub.storage.paths import HadoopPath


def make_fake_cluster_session(settings):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_never_falls_back_to_local_scratch_dir():
    assert (
        get_shared_dir(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:/work/"})
        )
        == "hdfs:/work"
    )
    with pytest.raises(InvalidJobError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_cluster_session({}))


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())


def test_materialization_scope_cleans_up_only_its_own_results(spark):
    outer_df = materialize(spark.range(1))
    with materialization_scope(spark):
        scoped_dir = HadoopPath(
            spark, materialize(spark.range(2)).inputFiles()[0]
        ).parent
        assert scoped_dir.exists()
    assert not scoped_dir.exists() and outer_df.count() == 1


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3)) == 3
    with pytest.raises(InvalidJobError):
        collect_bounded(spark.range(4), 3)


def test_session_settings_are_restored(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.lakepub.unset": 1}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.lakepub.unset", None) is None
