"""Distributed listing of the objects in a bucket.

Spark's built-in file sources skip empty files and names that start with '_' or '.', including
commit markers, and they collect the entire listing on the driver.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepub.errors import InvalidJobError
from lakepub.functions.times import zoned_to_utc
from lakepub.runtime import create_local_dataframe, union_all
from lakepub.scratch import materialize
from lakepub.storage.paths import HadoopPath
from lakepub.storage.tasks import map_partitions, open_root

# Each row is a file or, if the size is null, a key deferred to the next pass. Directory keys end
# in '/'.
_ENTRY_SCHEMA = "prefix string, object_key string, size_bytes bigint, micros bigint"
_FAN_OUT_PASSES = 2


def list_objects(
    spark: SparkSession,
    root: str,
    prefixes: Sequence[str] = ("",),
    keys_per_walk: int = 50_000,
) -> DataFrame:
    """Recursively list the files under ``root`` whose keys start with one of ``prefixes``.

    Returns ``prefix``, ``object_key``, ``size_bytes`` and ``last_modified``. A prefix with no files
    produces no rows, whereas an error fails the job, so the result is never partial.

    The tree is traversed in passes. A task walks up to ``keys_per_walk`` keys under a directory and
    defers the rest to the next pass, which repartitions them, so a large subtree is quickly spread
    across all tasks. The initial passes descend one level each to fan out the work.

    Intended for hierarchical file systems. For object stores, where this function cannot split the
    listing of a flat prefix, use :func:`lakepub.storage.pages.list_objects_paginated`.
    """
    bucket = HadoopPath(spark, root)
    if not bucket.exists():
        raise InvalidJobError(f"there is no bucket at {root}")
    walk = partial(_walk, bucket.qualified_uri, keys_per_walk)
    start_dirs = [
        (prefix, prefix[: prefix.rfind("/") + 1]) for prefix in dict.fromkeys(prefixes)
    ]
    pending_df = create_local_dataframe(
        spark, start_dirs, "prefix string, object_key string"
    )
    pass_dfs = []
    while not pass_dfs or not pending_df.isEmpty():
        descend = len(pass_dfs) >= _FAN_OUT_PASSES
        pass_dfs.append(
            materialize(
                map_partitions(
                    pending_df, "object_key", partial(walk, descend), _ENTRY_SCHEMA
                )
            )
        )
        pending_df = (
            pass_dfs[-1].filter(F.isnull("size_bytes")).select("prefix", "object_key")
        )
    last_modified = zoned_to_utc(F.timestamp_micros("micros")).alias("last_modified")
    files_df = union_all(pass_dfs).filter(F.isnotnull("size_bytes"))
    return files_df.select("prefix", "object_key", "size_bytes", last_modified)


def _walk(
    root: str, budget: int, descend: bool, pending: Iterator[tuple]
) -> Iterator[tuple]:
    filesystem, base_path = open_root(root)
    for prefix, start_key in pending:
        queue = deque([start_key])
        remaining_budget = budget
        while queue:
            for path, info in _list_entries(
                filesystem, f"{base_path}/{queue.popleft()}"
            ):
                key = path[len(base_path) + 1 :]
                remaining_budget = remaining_budget - 1
                if not key.startswith(prefix):
                    continue
                if info is None and remaining_budget >= 0:
                    info = filesystem.get_file_info(path)
                if info is None:
                    yield prefix, key, None, None
                elif info.is_file:
                    yield prefix, key, info.size, info.mtime_ns // 1000
                elif info.type == fs.FileType.Directory:
                    queue.append(f"{key}/")
            while queue and not (descend and remaining_budget > 0):
                yield prefix, queue.popleft(), None, None


def _list_entries(
    filesystem: fs.FileSystem, path: str
) -> Iterator[tuple[str, fs.FileInfo | None]]:
    """Yield (path, file info or None) for each directory entry, or for a deferred path itself.

    Local directories are streamed without metadata. Fetching it for each entry is the expensive
    step and can be deferred to other tasks.
    """
    if not path.endswith("/"):
        yield path, None
    elif filesystem.type_name == "local":
        if filesystem.get_file_info(path).type == fs.FileType.Directory:
            with os.scandir(path) as entries:
                yield from ((entry.path, None) for entry in entries)
    else:
        file_infos = filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        )
        yield from ((info.path, info) for info in file_infos)
