"""Materialization of intermediate results in a scratch directory shared across the cluster."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lakepub.errors import InvalidJobError
from lakepub.storage.paths import NO_COMMIT_MARKER_OPTIONS, get_hadoop_conf

_scoped_materialized_paths: ContextVar[list[str]] = ContextVar("pinned_in_block")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all machines can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise InvalidJobError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakepub-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/lakepub/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so the result survives executor loss.

    Parquet is used instead of a checkpoint because it allows column pruning on later reads and
    gives Spark accurate size statistics for choosing a join strategy.
    """
    path = new_scratch_dir(df.sparkSession, "pinned")
    df.write.mode("errorifexists").options(**NO_COMMIT_MARKER_OPTIONS).parquet(path)
    _scoped_materialized_paths.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def materialization_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that :func:`materialize` created within this scope.

    DataFrames built in the scope may depend on them, so write out any results before exiting.
    """
    created_paths: list[str] = []
    token = _scoped_materialized_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_materialized_paths.reset(token)
        for path in map(
            getattr(spark._jvm, "org.apache.hadoop.fs.Path"), created_paths
        ):
            path.getFileSystem(get_hadoop_conf(spark)).delete(path, True)
