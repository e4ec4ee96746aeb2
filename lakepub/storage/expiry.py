"""Plan and execute the cleanup of expired snapshots and superseded versions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakepub.errors import InvalidJobError
from lakepub.functions.times import utc_literal
from lakepub.operators.lookup import lookup_join
from lakepub.scratch import materialize
from lakepub.storage.commits import (
    COMMIT_ORDER,
    QUEUE_ROOT,
    commits,
    parse_queue_objects,
)
from lakepub.storage.deletion import DeleteObjectsFn, delete_objects
from lakepub.storage.paths import COMMIT_MARKER
from lakepub.storage.versions import VERSION_NAME_PATTERN

MARKER_WAVE, DATA_WAVE = 1, 2

_SNAPSHOT_KEY_COLUMNS = ["queue_name", "snapshot_name"]


def plan_expiry(
    listing_df: DataFrame, keep: int = 3, root: str = QUEUE_ROOT
) -> DataFrame:
    """Return the objects to delete, retaining each queue's latest ``keep`` committed snapshots.

    Uncommitted snapshots never expire, since a write may still be in progress. ``delete_wave``
    orders commit markers before data, so a partially deleted snapshot never appears committed.
    """
    if keep < 1:
        raise InvalidJobError("a queue must keep at least its newest snapshot")
    commits_df = commits(listing_df, root)
    recency_window = Window.partitionBy("queue_name").orderBy(
        *map(F.desc, COMMIT_ORDER)
    )
    # Spark applies a top-k filter in every task before the shuffle, so long queues cause no skew.
    retained_df = commits_df.withColumn(
        "recency", F.row_number().over(recency_window)
    ).filter(F.col("recency") <= keep)
    expired_df = commits_df.join(
        retained_df, _SNAPSHOT_KEY_COLUMNS, "left_anti"
    ).select(*_SNAPSHOT_KEY_COLUMNS)
    return lookup_join(
        _to_expiry_plan(parse_queue_objects(listing_df, root)),
        expired_df,
        _SNAPSHOT_KEY_COLUMNS,
        "left_semi",
    )


def plan_version_expiry(listing_df: DataFrame, replaced_before: datetime) -> DataFrame:
    """Return the objects of caches and directory-backed tables superseded by a later version.

    A full version supersedes all earlier versions; a merged version supersedes only the earlier
    files in its buckets. Readers may still be using a recently superseded version, so only
    replacements committed before ``replaced_before`` count. The result has the same schema as
    :func:`plan_expiry`, with the dataset directory as ``queue_name`` and the version directory as
    ``snapshot_name``.
    """
    pattern = rf"(?s)\A(.*/|)({VERSION_NAME_PATTERN})/(.*)\z"
    group_names = ("queue_name", "snapshot_name", "number", "kind", "file")
    parsed_columns = {
        name: F.regexp_extract("object_key", pattern, i)
        for i, name in enumerate(group_names, 1)
    }
    objects_df = (
        listing_df.filter(F.col("object_key").rlike(pattern))
        .withColumns(parsed_columns)
        .withColumn("is_commit", F.col("file") == COMMIT_MARKER)
        .withColumn("bucket", F.regexp_substr("file", F.lit(r"\A_bucket=\d+")))
    )
    eligible_commits_df = objects_df.filter("is_commit").filter(
        F.col("last_modified") < utc_literal(replaced_before)
    )
    full_commits_df = eligible_commits_df.filter(F.col("kind") == "full")
    merged_objects_df = objects_df.join(
        eligible_commits_df.filter(F.col("kind") == "merged"),
        _SNAPSHOT_KEY_COLUMNS,
        "left_semi",
    )
    bucket_keys = ["queue_name", "bucket"]
    last_full_df = full_commits_df.groupBy("queue_name").agg(
        F.max("number").alias("last_full")
    )
    last_merge_df = (
        merged_objects_df.groupBy(*bucket_keys)
        .agg(F.max("number").alias("last_merge"))
        .dropna()
    )
    joined_df = lookup_join(
        lookup_join(objects_df, materialize(last_full_df), ["queue_name"]),
        materialize(last_merge_df),
        bucket_keys,
    )
    return _to_expiry_plan(
        joined_df.filter(F.col("number") < F.greatest("last_full", "last_merge"))
    )


def _to_expiry_plan(objects_df: DataFrame) -> DataFrame:
    delete_wave = F.when(F.col("is_commit"), MARKER_WAVE).otherwise(DATA_WAVE)
    return objects_df.select(
        "object_key",
        *_SNAPSHOT_KEY_COLUMNS,
        "size_bytes",
        delete_wave.alias("delete_wave"),
    )


def execute_expiry_plan(
    plan_df: DataFrame, remove: DeleteObjectsFn, root: str = QUEUE_ROOT
) -> DataFrame:
    """Run a persisted expiry plan through :func:`delete_objects` and report each key's outcome.

    Commit markers are deleted before data. If a marker cannot be deleted, its snapshot still
    appears committed, so the data is retained and reported with the outcome 'held'.
    """
    markers_df = plan_df.filter(F.col("delete_wave") == MARKER_WAVE)
    marker_results_df = delete_objects(markers_df, root, remove)
    undeleted_markers_df = markers_df.join(
        marker_results_df.filter(F.col("outcome") != "deleted"),
        "object_key",
        "left_semi",
    )
    held_snapshots_df = materialize(
        undeleted_markers_df.select(
            *_SNAPSHOT_KEY_COLUMNS, F.lit("held").alias("outcome")
        )
    )
    data_objects_df = lookup_join(
        plan_df.filter(F.col("delete_wave") == DATA_WAVE),
        held_snapshots_df,
        _SNAPSHOT_KEY_COLUMNS,
    )
    data_results_df = delete_objects(
        data_objects_df.filter(F.isnull("outcome")), root, remove
    )
    held_objects_df = data_objects_df.filter(F.isnotnull("outcome")).select(
        "object_key", "outcome"
    )
    return marker_results_df.unionByName(data_results_df).unionByName(
        held_objects_df, allowMissingColumns=True
    )


def expire_snapshots(
    listing_df: DataFrame,
    remove: DeleteObjectsFn,
    keep: int = 3,
    root: str = QUEUE_ROOT,
) -> DataFrame:
    """Delete expired snapshots by running :func:`plan_expiry`, then :func:`execute_expiry_plan`."""
    return execute_expiry_plan(
        materialize(plan_expiry(listing_df, keep, root)), remove, root
    )
