"""Hash-bucketed tables with incremental writes that update only the buckets a batch affects."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepub.errors import MissingTableError
from lakepub.runtime import create_local_dataframe, get_parallelism
from lakepub.scratch import materialize, materialization_scope
from lakepub.storage.paths import (
    COMMIT_MARKER,
    NO_GLOB_OPTIONS,
    NO_COMMIT_MARKER_OPTIONS,
    HadoopPath,
)
from lakepub.storage.versions import VERSION_NAME_PATTERN

# Compaction threshold: this many parts of a bucket with the same batch count are merged into one.
PARTS_PER_TIER = 4

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass
class _Manifest:
    """Commit metadata. ``parts`` lists each bucket's (version name, batch count), oldest first."""

    number: int
    schema: str
    parts: list[list[tuple[str, int]]]


class BucketedTable:
    """A Parquet table bucketed by a hash of ``keys``. Reads are plain scans with no merge step.

    Each commit creates a version directory with files for the affected buckets, and a commit marker
    listing the current files of all buckets. Interrupted writes are therefore never visible, and
    active readers are unaffected. The first commit fixes the number of ``buckets``, which defaults
    to the session's parallelism; choose it so that each bucket holds a few files at the table's
    full size. Concurrent writers are not supported. Use ``expiry.plan_version_expiry`` to list
    superseded files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        buckets: int | None = None,
    ):
        self.spark = spark
        self.folder = HadoopPath(spark, path)
        self.keys = keys
        self.buckets = buckets or get_parallelism(spark)

    def merge(
        self, batch_df: DataFrame, merge_fn: MergeFunction, batch_id: int | None = None
    ) -> None:
        """Rewrite the affected buckets with the result of ``merge_fn(existing_df, batch_df)``.

        The batch is skipped if ``batch_id`` has already been committed.
        """
        self._commit(batch_df, batch_id, merge_fn, absorbs=len)

    def append(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch, unless ``batch_id`` has already been committed.

        Compaction is size-tiered, so a row is rewritten once each time the number of batches
        quadruples.
        """
        self._commit(
            batch_df,
            batch_id,
            lambda existing_df, new_df: existing_df.unionByName(new_df),
            _count_parts_to_compact,
        )

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or prune to the buckets containing the keys in ``near``."""
        manifest = self._manifest()
        if manifest is None:
            raise MissingTableError(f"nothing has been committed to {self.folder}")
        buckets = (
            range(len(manifest.parts))
            if near is None
            else self._touched(near, manifest)
        )
        return self._scan(
            manifest, ((b, part) for b in buckets for part in manifest.parts[b])
        )

    def _commit(
        self,
        batch_df: DataFrame,
        batch_id: int | None,
        merge_fn: MergeFunction,
        absorbs: Callable,
    ) -> None:
        """Merge the batch with each affected bucket's last ``absorbs(parts)`` parts and commit."""
        empty_manifest = _Manifest(
            -1, batch_df.schema.toNullable().toDDL(), [[] for _ in range(self.buckets)]
        )
        manifest = self._manifest() or empty_manifest
        if batch_id is not None and batch_id <= manifest.number:
            return
        with materialization_scope(self.spark):
            batch_df, replaced_parts = materialize(batch_df), {}
            for bucket in self._touched(batch_df, manifest):
                parts = manifest.parts[bucket]
                replaced_parts[bucket] = [parts.pop() for _ in range(absorbs(parts))]
            manifest.number = manifest.number + 1 if batch_id is None else batch_id
            is_partial = any(manifest.parts[bucket] for bucket in replaced_parts)
            kind = (
                "added" if is_partial else "merged" if any(manifest.parts) else "full"
            )
            version_dir = (
                self.folder / f"{manifest.number:010d}-{kind}-{uuid.uuid4().hex[:12]}"
            )
            existing_df = self._scan(
                manifest,
                ((b, part) for b in replaced_parts for part in replaced_parts[b]),
            )
            merged_df = merge_fn(existing_df, batch_df).withColumn(
                "_bucket", self._bucket(manifest)
            )
            sort_columns = ["_bucket", *self.keys]
            clustered_df = merged_df.hint("rebalance", "_bucket").sortWithinPartitions(
                *sort_columns
            )
            clustered_df.write.options(**NO_COMMIT_MARKER_OPTIONS).partitionBy(
                "_bucket"
            ).parquet(version_dir.uri)
        written_partitions = {child.name for child in version_dir.children()}
        for bucket, parts in replaced_parts.items():
            if f"_bucket={bucket}" in written_partitions:
                manifest.parts[bucket].append(
                    (version_dir.name, 1 + sum(batch_count for _, batch_count in parts))
                )
        (version_dir / COMMIT_MARKER).create_with_text(json.dumps(asdict(manifest)))

    def _manifest(self) -> _Manifest | None:
        for version_dir in reversed(self.folder.children()):
            if (
                re.fullmatch(VERSION_NAME_PATTERN, version_dir.name)
                and (version_dir / COMMIT_MARKER).exists()
            ):
                return _Manifest(
                    **json.loads((version_dir / COMMIT_MARKER).read_text())
                )
        return None

    def _bucket(self, manifest: _Manifest) -> Column:
        # Cast to string so that a key hashes the same regardless of its numeric type's width.
        keys = (F.col(key).cast("string") for key in self.keys)
        return F.pmod(F.hash(*keys), F.lit(len(manifest.parts)))

    def _touched(self, df: DataFrame, manifest: _Manifest) -> list[int]:
        return [
            bucket
            for (bucket,) in df.select(self._bucket(manifest)).distinct().collect()
        ]

    def _scan(
        self, manifest: _Manifest, parts: Iterable[tuple[int, tuple]]
    ) -> DataFrame:
        paths = [
            f"{self.folder}/{version}/_bucket={bucket}"
            for bucket, (version, _) in parts
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], manifest.schema)
        return (
            self.spark.read.schema(manifest.schema)
            .options(**NO_GLOB_OPTIONS)
            .parquet(*paths)
        )


def _count_parts_to_compact(parts: list[tuple[str, int]]) -> int:
    """Count the trailing parts to compact with the next batch, cascading as each tier fills."""
    num_parts, batches_per_part, required_parts = 0, 1, PARTS_PER_TIER - 1
    while [
        batch_count
        for _, batch_count in parts[::-1][num_parts : num_parts + required_parts]
    ] == [batches_per_part] * required_parts:
        num_parts, batches_per_part = (
            num_parts + required_parts,
            batches_per_part * PARTS_PER_TIER,
        )
    return num_parts
