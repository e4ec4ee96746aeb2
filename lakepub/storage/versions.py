"""Versioned datasets that are overwritten or appended to by adding immutable directories."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakepub.errors import MissingTableError
from lakepub.storage.paths import (
    COMMIT_MARKER,
    NO_GLOB_OPTIONS,
    NO_COMMIT_MARKER_OPTIONS,
    HadoopPath,
)

# Version directory name: version number, version type and a random suffix.
VERSION_NAME_PATTERN = r"(\d{10})-(full|added|merged)-\w+"


class Version(NamedTuple):
    """A committed version directory of a dataset."""

    number: int
    folder: HadoopPath


class VersionedDataset:
    """A dataset stored as numbered directories, each visible once its commit marker exists.

    The current data is the latest full version plus any versions appended after it. Partial writes
    are therefore never visible, active readers keep their files, and a write can read the data it
    overwrites. The commit marker stores the schema, so an empty dataset has one too.
    Assumes a single writer. ``expiry.plan_version_expiry`` lists superseded directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = HadoopPath(spark, path)
        self.file_format = file_format
        self.options = dict(options or {})

    def current(self) -> list[Version]:
        """Return the active versions, oldest first, or an empty list before the first commit."""
        versions = []
        for version_dir in reversed(self.folder.children()):
            match = re.fullmatch(VERSION_NAME_PATTERN, version_dir.name)
            if match and (version_dir / COMMIT_MARKER).exists():
                versions.insert(0, Version(int(match[1]), version_dir))
                if match[2] == "full":
                    break
        return versions

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.current())

    def read(self) -> DataFrame:
        """Read a snapshot of the current data, unaffected by later writes."""
        versions = self.current()
        if not versions:
            raise MissingTableError(f"nothing has been committed to {self.folder}")
        schema = StructType.fromJson(
            json.loads((versions[-1].folder / COMMIT_MARKER).read_text())
        )
        paths = [version.folder.uri for version in versions]
        return self.spark.read.load(
            paths, self.file_format, schema, **self.options, **NO_GLOB_OPTIONS
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the dataset by committing ``df`` as a full version."""
        self._write(df, self._new_folder("full"))

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the dataset as a new version."""
        self._write(df, self._new_folder("added"))

    def clear(self, schema: StructType) -> None:
        """Commit an empty full version without running a Spark job."""
        self._commit(self._new_folder("full"), schema)

    def adopt(self, source_dir: HadoopPath, schema: StructType) -> None:
        """Move a fully written directory into the dataset and commit it as a full version."""
        version_dir = self._new_folder("full")
        source_dir.move_to(version_dir)
        self._commit(version_dir, schema)

    def _new_folder(self, version_type: str) -> HadoopPath:
        next_version = max(
            (version.number + 1 for version in self.current()), default=0
        )
        # The random suffix prevents a retry from colliding with files left by a failed attempt.
        return (
            self.folder / f"{next_version:010d}-{version_type}-{uuid.uuid4().hex[:12]}"
        )

    def _write(self, df: DataFrame, version_dir: HadoopPath) -> None:
        df.write.save(
            version_dir.uri,
            self.file_format,
            **self.options,
            **NO_COMMIT_MARKER_OPTIONS,
        )
        self._commit(version_dir, df.schema)

    @staticmethod
    def _commit(version_dir: HadoopPath, schema: StructType) -> None:
        (version_dir / COMMIT_MARKER).create_with_text(schema.json())
