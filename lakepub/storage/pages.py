"""Paginated, resumable bucket listing, parallelized by key range.

Object stores have no directories. They return the keys after a given key in UTF-8 byte order, which
matches how Python and Spark sort strings.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise
from typing import Any

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepub.functions.times import zoned_to_utc
from lakepub.operators.ordering import read_with_row_numbers, write_in_key_order
from lakepub.runtime import create_local_dataframe, union_all
from lakepub.scratch import materialize
from lakepub.storage.tasks import map_partitions, open_root

PAGE_SIZE = 1000

#: ``pages(prefix, start_after, limit)`` returns the next (key, size in bytes, epoch microseconds)
#: tuples in key order. A page may be shorter than ``limit``, but is empty only if no keys remain.
PageFetcher = Callable[[str, str, int], Sequence[tuple[str, int, int]]]

# Estimated ranges are often empty, so start each one with a small page.
_FIRST_PAGE_SIZE = 8
_RANGES_PER_SPLIT = 32

# Each row is a file or, if the size is null, a pending key range (``object_key``, ``until``].
_ENTRY_SCHEMA = (
    "prefix string, object_key string, until string, size_bytes bigint, micros bigint"
)


@dataclass(frozen=True)
class S3PageFetcher:
    """Page fetcher for an S3 bucket. ``new_client`` should return a cached boto3-style client."""

    new_client: Callable[[], Any]
    bucket: str

    def __call__(
        self, prefix: str, start_after: str, limit: int
    ) -> list[tuple[str, int, int]]:
        request = {"Bucket": self.bucket, "Prefix": prefix, "StartAfter": start_after}
        while True:
            response = self.new_client().list_objects_v2(**request, MaxKeys=limit)
            if (objects := response.get("Contents", [])) or not response.get(
                "IsTruncated"
            ):
                return [
                    (
                        obj["Key"],
                        obj["Size"],
                        round(obj["LastModified"].timestamp() * 1e6),
                    )
                    for obj in objects
                ]
            request["ContinuationToken"] = response["NextContinuationToken"]


@dataclass(frozen=True)
class DirectoryPageFetcher:
    """Page fetcher for a directory tree. Each call re-lists the directories it traverses."""

    root: str

    def __call__(
        self, prefix: str, start_after: str, limit: int
    ) -> list[tuple[str, int, int]]:
        filesystem, base_path = open_root(self.root)

        def should_visit(key: str) -> bool:
            is_ancestor = [
                target.startswith(key) and key.endswith("/")
                for target in (prefix, start_after)
            ]
            return (key.startswith(prefix) or is_ancestor[0]) and (
                key > start_after or is_ancestor[1]
            )

        def iter_keys(directory: str) -> Iterator[str]:
            last_key = ""
            while True:
                keys = (
                    directory + name
                    for name in _list_names(filesystem, f"{base_path}/{directory}")
                )
                page_keys = heapq.nsmallest(
                    PAGE_SIZE, (k for k in keys if k > last_key and should_visit(k))
                )
                for key in page_keys:
                    yield from iter_keys(key) if key.endswith("/") else [key]
                if len(page_keys) < PAGE_SIZE:
                    return
                last_key = page_keys[-1]

        keys = list(islice(iter_keys(""), limit))
        file_infos = filesystem.get_file_info([f"{base_path}/{key}" for key in keys])
        return [
            (key, info.size, info.mtime_ns // 1000)
            for key, info in zip(keys, file_infos)
        ]


def list_objects_paginated(
    spark: SparkSession,
    pages: PageFetcher,
    prefixes: Sequence[str] = ("",),
    start_after: str = "",
    keys_per_range: int = 20_000,
) -> DataFrame:
    """List the keys after ``start_after`` under ``prefixes``, with the schema of ``list_objects``.

    A task paginates through a range until it reaches ``keys_per_range`` keys, then splits the rest
    into subranges that the next pass repartitions. Even a single flat prefix is therefore quickly
    spread across all tasks. An error on any page fails the job, so the result is never partial.
    """
    initial_ranges = [(prefix, start_after, None) for prefix in dict.fromkeys(prefixes)]
    pending_df = create_local_dataframe(
        spark, initial_ranges, "prefix string, object_key string, until string"
    )
    partition_fn = partial(_list_ranges, pages, keys_per_range)
    pass_dfs = []
    while not pass_dfs or not pending_df.isEmpty():
        pass_dfs.append(
            materialize(
                map_partitions(pending_df, "object_key", partition_fn, _ENTRY_SCHEMA)
            )
        )
        pending_df = (
            pass_dfs[-1].filter(F.isnull("size_bytes")).select(*pending_df.columns)
        )
    last_modified = zoned_to_utc(F.timestamp_micros("micros")).alias("last_modified")
    files_df = union_all(pass_dfs).filter(F.isnotnull("size_bytes"))
    return files_df.select("prefix", "object_key", "size_bytes", last_modified)


def resume_inventory(
    existing_df: DataFrame, pages: PageFetcher, path: str, prefix: str = ""
) -> DataFrame:
    """Complete a partial inventory by listing only the keys after the last one in ``existing_df``.

    ``existing_df`` must contain every key up to its last one. The full inventory is written in key
    order to the new directory ``path``. Returns ``object_key``, ``list_position`` and ``resumed``,
    which is true for newly listed keys.
    """
    spark = existing_df.sparkSession
    last_key = existing_df.agg(F.max("object_key")).first()[0] or ""
    listings = {
        False: existing_df,
        True: list_objects_paginated(spark, pages, [prefix], last_key),
    }
    key_dfs = (
        df.select("object_key", F.lit(is_resumed).alias("resumed"))
        for is_resumed, df in listings.items()
    )
    write_in_key_order(union_all(key_dfs), ["object_key"], path)
    inventory_df = read_with_row_numbers(spark, path, "list_position")
    return inventory_df.select("object_key", "list_position", "resumed")


def _list_names(filesystem: fs.FileSystem, directory: str) -> Iterator[str]:
    """Yield the entry names in a directory, with a trailing '/' on subdirectories."""
    if filesystem.type_name == "local":
        with os.scandir(directory) as entries:
            yield from (entry.name + "/" * entry.is_dir() for entry in entries)
    else:
        file_infos = filesystem.get_file_info(fs.FileSelector(directory))
        yield from (info.base_name + "/" * (not info.is_file) for info in file_infos)


def _list_ranges(
    pages: PageFetcher, budget: int, ranges: Iterator[tuple]
) -> Iterator[tuple]:
    for prefix, start_after, end_key in ranges:
        keys, limit = [], _FIRST_PAGE_SIZE
        while len(keys) < budget:
            page = pages(prefix, keys[-1] if keys else start_after, limit)
            entries_in_range = [
                entry for entry in page if end_key is None or entry[0] <= end_key
            ]
            yield from (
                (prefix, key, None, size, micros)
                for key, size, micros in entries_in_range
            )
            if not page or len(entries_in_range) < len(page):
                break
            keys += [key for key, _, _ in page]
            limit = PAGE_SIZE
        else:
            bounds = [keys[-1], *_estimate_split_points(keys, prefix, end_key), end_key]
            yield from (
                (prefix, low, high, None, None) for low, high in pairwise(bounds)
            )


def _estimate_split_points(
    keys: list[str], prefix: str, end_key: str | None
) -> list[str]:
    """Estimate split points for the remaining key range from the keys listed so far.

    Each candidate is a prefix of the last key followed by a higher character sampled from the
    listed keys. The choice of split points does not affect the listing. Positions past the keys'
    first difference are skipped, since they would give ranges smaller than the one just listed.
    """
    last_key = keys[-1]
    common_prefix_len = len(os.path.commonprefix([keys[0], last_key]))
    alphabet = set().union(
        *(key[common_prefix_len:] for key in keys[:: len(keys) // PAGE_SIZE + 1])
    )
    candidates = {
        last_key[:i] + char
        for i in range(len(prefix), common_prefix_len + 1)
        for char in alphabet
    }
    split_points = sorted(
        point
        for point in candidates
        if point > last_key and (end_key is None or point < end_key)
    )
    return split_points[:: len(split_points) // _RANGES_PER_SPLIT + 1]
