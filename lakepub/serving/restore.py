"""Restore queues and a serving store from their table exports into a caller-provided directory.

Used to dry-run a publish, upsert or rollback on a copy of the real state. An export contains:

- snapshot rows: ``queue_name``, ``snapshot_name`` and the snapshots' data columns;
- the object listing of the queues;
- pointers: ``table_alias``, ``live_table`` and ``standby_table``;
- serving rows: ``table_name`` and the tables' data columns.

Data rows are written to partitions in a single scan without a shuffle. Only metadata is collected
to the driver: one row per alias, table or queue.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakepub.runtime import collect_bounded, run_concurrently, create_local_dataframe
from lakepub.serving.pointers import Pointer
from lakepub.serving.stores import FolderStore
from lakepub.storage.commits import get_latest_commit_per_queue
from lakepub.storage.paths import NO_GLOB_OPTIONS, NO_COMMIT_MARKER_OPTIONS, HadoopPath
from lakepub.storage.queue import Commit, SnapshotQueue

_SNAPSHOT_KEYS = ("queue_name", "snapshot_name")


def get_exported_pointers(pointers_df: DataFrame) -> dict[str, Pointer]:
    """Collect an exported pointer table into a dict keyed by alias."""
    rows = collect_bounded(
        pointers_df.select("table_alias", "live_table", "standby_table")
    )
    return {row.table_alias: Pointer(*row) for row in rows}


def get_exported_pointer(pointers_df: DataFrame, alias: str) -> Pointer:
    """Return an alias's exported pointer, or a default pointer if it has none."""
    matches = get_exported_pointers(pointers_df.filter(F.col("table_alias") == alias))
    return matches.get(alias, Pointer(alias))


def get_exported_table(serving_df: DataFrame, table: str) -> DataFrame:
    """Return one table's rows from an export of serving rows."""
    return serving_df.filter(F.col("table_name") == table).drop("table_name")


def restore_tables(
    store: FolderStore, serving_df: DataFrame, tables: Collection[str]
) -> FolderStore:
    """Restore the named tables from the export. Tables with no exported rows are created empty."""
    selected_df = serving_df.filter(F.col("table_name").isin(*tables))
    staging_dir = _write_partitioned(selected_df, ["table_name"], store.folder)
    schema = serving_df.drop("table_name").schema

    def restore_table(table: str) -> None:
        if (
            partition_dir := _partition_path(staging_dir, "table_name", table)
        ).exists():
            store.versions(table).adopt(partition_dir, schema)
        else:
            store.truncate(table, schema)

    run_concurrently(store.spark, restore_table, tables)
    return store


def restore_store(
    serving_df: DataFrame, pointers: Collection[Pointer], path: str
) -> FolderStore:
    """Create a store at ``path`` with the given pointers and the tables they reference."""
    store = FolderStore(serving_df.sparkSession, path)
    restore_tables(store, serving_df, {table for p in pointers for table in p.tables})
    run_concurrently(store.spark, store.save_pointer, pointers)
    return store


class RestoredQueue(SnapshotQueue):
    """A queue restored from an export, in which any snapshot can be read.

    Copying a commit marker would not preserve its timestamp, so the latest commit is passed in as
    ``latest`` and is the only one listed. Empty snapshots have no partition directory.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, latest: Commit | None
    ):
        super().__init__(spark, path)
        self._schema, self._newest = schema, latest

    def commits(self) -> list[Commit]:
        return [self._newest] if self._newest else []

    def read(self, commit: Commit | None = None) -> DataFrame:
        snapshot_name = (commit or self.newest()).snapshot_name
        path = _partition_path(self.folder, "snapshot_name", snapshot_name)
        if not path.exists():
            return create_local_dataframe(self.spark, [], self._schema.toDDL())
        return (
            self.spark.read.schema(self._schema)
            .options(**NO_GLOB_OPTIONS)
            .parquet(path.uri)
        )


def restore_queues(
    snapshots_df: DataFrame,
    listing_df: DataFrame,
    path: str,
    names: Collection[str] | None = None,
) -> dict[str, SnapshotQueue]:
    """Restore queues under ``path``, keyed by name. ``names`` defaults to all with a commit."""
    spark = snapshots_df.sparkSession
    schema = snapshots_df.drop(*_SNAPSHOT_KEYS).schema
    queue_filter = F.lit(True) if names is None else F.col("queue_name").isin(*names)
    root = _write_partitioned(
        snapshots_df.filter(queue_filter), _SNAPSHOT_KEYS, HadoopPath(spark, path)
    )
    commits = collect_bounded(
        get_latest_commit_per_queue(listing_df).filter(queue_filter).dropna()
    )
    latest_commits = {
        queue: Commit(time, snapshot) for queue, snapshot, time in commits
    }
    dirs = {
        name: _partition_path(root, "queue_name", name)
        for name in names or latest_commits
    }
    return {
        name: RestoredQueue(spark, queue_dir.uri, schema, latest_commits.get(name))
        for name, queue_dir in dirs.items()
    }


def _write_partitioned(
    df: DataFrame, columns: Sequence[str], parent: HadoopPath
) -> HadoopPath:
    """Write a new Parquet dataset partitioned by hashed string ``columns``, and return its root."""
    root = parent / f"restored-{uuid.uuid4().hex}"
    hashed_df = df.withColumns({column: F.sha2(column, 256) for column in columns})
    hashed_df.write.options(**NO_COMMIT_MARKER_OPTIONS).partitionBy(*columns).parquet(
        root.uri
    )
    return root


def _partition_path(parent: HadoopPath, column: str, value: str) -> HadoopPath:
    """Return the partition directory for ``value``, hashed so that any string is path-safe."""
    return parent / f"{column}={sha256(value.encode()).hexdigest()}"
