"""A directory of timestamped snapshots that passes data from a prepare job to a publish job."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lakepub.errors import InvalidJobError, NoCommittedSnapshotError
from lakepub.functions.times import as_utc
from lakepub.storage.paths import (
    COMMIT_MARKER,
    NO_GLOB_OPTIONS,
    NO_COMMIT_MARKER_OPTIONS,
    HadoopPath,
)

# Snapshot directories are named after the UTC time of the run that wrote them.
SNAPSHOT_NAME_FORMAT = "%Y%m%d-%H%M%S.parquet"


class Commit(NamedTuple):
    """A committed snapshot. Instances sort oldest first, by commit time and then by name."""

    committed_at: datetime
    snapshot_name: str


class SnapshotQueue:
    """A directory of full snapshots. Readers use the latest one that has a commit marker.

    Reading a snapshot does not remove it from the queue.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = HadoopPath(spark, path)

    def write(self, df: DataFrame, run_time: datetime) -> Commit:
        """Write and commit a run's snapshot, overwriting any snapshot for the same second."""
        name = as_utc(run_time).strftime(SNAPSHOT_NAME_FORMAT)
        df.write.mode("overwrite").options(**NO_COMMIT_MARKER_OPTIONS).parquet(
            self._snapshot(name).uri
        )
        return self.commit(name)

    def commit(self, snapshot_name: str) -> Commit:
        """Write the commit marker that makes a fully written snapshot visible to readers."""
        marker = self._snapshot(snapshot_name) / COMMIT_MARKER
        marker.touch()
        return Commit(marker.modified_at(), snapshot_name)

    def commits(self) -> list[Commit]:
        """Return the committed snapshots, oldest first, using a single bulk listing."""
        commit_times = self.folder.children_holding(COMMIT_MARKER)
        return sorted(
            Commit(committed_at, name) for name, committed_at in commit_times.items()
        )

    def newest(self) -> Commit:
        """Return the latest commit, or raise :class:`NoCommittedSnapshotError` if there is none."""
        commits = self.commits()
        if not commits:
            raise NoCommittedSnapshotError(f"no committed snapshot in {self.folder}")
        return commits[-1]

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read a committed snapshot, defaulting to the latest."""
        name = (commit or self.newest()).snapshot_name
        return self.spark.read.options(**NO_GLOB_OPTIONS).parquet(
            self._snapshot(name).uri
        )

    def _snapshot(self, name: str) -> HadoopPath:
        if not is_folder_name(name):
            raise InvalidJobError(f"{name!r} cannot be the name of a snapshot")
        return self.folder / name


def is_folder_name(name: str) -> bool:
    """Return whether an untrusted name is a single path segment with no path traversal."""
    return name not in ("", ".", "..") and "/" not in name
