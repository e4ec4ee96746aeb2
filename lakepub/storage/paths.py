"""Lightweight file operations, such as writing commit markers, on any Hadoop file system."""

from __future__ import annotations

import re
import uuid
from copy import copy
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from lakepub.errors import InvalidJobError

COMMIT_MARKER = "_SUCCESS"

# Writer option that disables the automatic commit marker so that the caller can write it.
NO_COMMIT_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Reader option that disables glob expansion, so brackets and asterisks in paths are literal.
NO_GLOB_OPTIONS = {"__globPaths__": "false"}

# Hierarchical file systems. All others are treated as object stores with paginated recursive
# listing.
_FOLDER_SCHEMES = {"file", "hdfs", "viewfs", "webhdfs"}

# Extracts the path and modification time from the string form of a Hadoop FileStatus.
_FILE_STATUS_PATTERN = re.compile(
    r"\{path=([^\0]*?); isDirectory=false;[^\0]*? modification_time=(-?\d+)"
)


def get_hadoop_conf(spark: SparkSession):
    """Return the JVM's Hadoop configuration, including session-level settings."""
    return spark._jsparkSession.sessionState().newHadoopConf()


class HadoopPath:
    """A path accessed through Hadoop's FileSystem API with the session's schemes and credentials."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = uri.rstrip("/")
        if not self.uri:
            raise InvalidJobError(f"{uri!r} is not the path of a dataset")
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._path.getFileSystem(get_hadoop_conf(spark))

    def __truediv__(self, name: str) -> HadoopPath:
        return self._beside(f"{self.uri}/{name}")

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        """The last path segment."""
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> HadoopPath:
        """The parent directory."""
        return self._beside(self.uri.rpartition("/")[0])

    @property
    def qualified_uri(self) -> str:
        """The URI with its scheme and host, for code that doesn't know the default file system."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._path)

    def children(self) -> list[HadoopPath]:
        """Return the direct children sorted by name, or an empty list if the path doesn't exist."""
        path = self._path
        if not self._file_system.exists(path):
            return []
        to_paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        child_uris = self._joined(to_paths(self._file_system.listStatus(path))).split(
            "\0"
        )
        return [
            self / name
            for name in sorted(uri.rpartition("/")[2] for uri in child_uris if uri)
        ]

    def children_holding(self, name: str) -> dict[str, datetime]:
        """Map each direct subdirectory containing a file ``name`` to that file's modification time.

        Uses a single bulk listing regardless of the number of subdirectories.
        """
        if not self.exists():
            return {}
        base_uri = self.qualified_uri.rstrip("/")
        if base_uri.partition(":")[0] in _FOLDER_SCHEMES:
            escaped_uri = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", base_uri)
            statuses = self._file_system.globStatus(
                self._new_path(f"{escaped_uri}/*/{name}")
            )
        else:
            to_list = getattr(
                self._jvm, "org.apache.hadoop.util.functional.RemoteIterators"
            ).toList
            statuses = to_list(self._file_system.listFiles(self._path, True)).toArray()
        files = _FILE_STATUS_PATTERN.findall(self._joined(statuses))
        entries = (
            (*path[len(base_uri) + 1 :].partition("/"), millis)
            for path, millis in files
        )
        return {
            child: _millis_to_utc(int(millis))
            for child, _, file, millis in entries
            if file == name
        }

    def modified_at(self) -> datetime:
        """Return the file's modification time in UTC."""
        return _millis_to_utc(
            self._file_system.getFileStatus(self._path).getModificationTime()
        )

    def make_folder(self) -> None:
        """Create this directory and its parents if they don't exist."""
        self._file_system.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file."""
        self._file_system.create(self._path).close()

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_with_text(self, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_path = self.parent / f"_draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_path._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: HadoopPath) -> None:
        """Rename a file or directory. Raises ``FileExistsError`` if ``target`` already exists."""
        if target.exists():
            raise FileExistsError(target.uri)
        target.parent.make_folder()
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def _joined(self, java_array) -> str:
        """Join a Java array into a NUL-delimited string to avoid a JVM round trip per element."""
        return (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(java_array)
            .mkString("\0")
        )

    def _beside(self, uri: str) -> HadoopPath:
        clone = copy(self)
        clone.uri = uri
        return clone

    @property
    def _path(self):
        # Hadoop needs the trailing slash to treat 's3a://bucket' as the bucket root.
        return self._new_path(f"{self.uri}/")


def _millis_to_utc(millis: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(milliseconds=millis)
