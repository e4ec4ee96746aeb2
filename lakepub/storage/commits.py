"""Derive the state of snapshot queues from an object listing.

A listing has the columns ``object_key`` and ``last_modified``, plus ``etag`` if the store reports
one. Snapshot S of queue Q is stored under ``<root>Q/S/`` and is committed once a commit marker
exists directly in that directory. A marker with a null or empty etag is an incomplete write and
does not count as a commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepub.functions.values import fill_default
from lakepub.operators.running import (
    WindowFrame,
    RunningAggregate,
    with_running_aggregates,
)
from lakepub.storage.paths import COMMIT_MARKER

QUEUE_ROOT = "queues/"

# Commits are ordered by commit time, not by the timestamp in the snapshot name.
COMMIT_ORDER = ("committed_at", "snapshot_name")


def parse_queue_objects(listing_df: DataFrame, root: str = QUEUE_ROOT) -> DataFrame:
    """Filter to objects inside queues and add ``queue_name``, ``snapshot_name`` and ``is_commit``.

    ``snapshot_name`` is null for objects outside a snapshot directory.
    """
    key, parts = F.col("object_key"), F.col("_parts")
    queue, snapshot, relative_path = (F.get(parts, index) for index in range(3))
    in_snapshot = relative_path.isNotNull() & (snapshot != "")
    is_commit = in_snapshot & (relative_path == COMMIT_MARKER)
    if "etag" in listing_df.columns:
        is_commit &= F.col("etag") != ""
    return (
        listing_df.filter(key.startswith(root))
        .withColumn("_parts", F.split(F.substr(key, F.lit(len(root) + 1)), "/", 3))
        .filter(snapshot.isNotNull() & (queue != ""))
        .select(
            *listing_df.columns,
            queue.alias("queue_name"),
            F.when(in_snapshot, snapshot).alias("snapshot_name"),
            fill_default(is_commit, False).alias("is_commit"),
        )
    )


def commits(listing_df: DataFrame, root: str = QUEUE_ROOT) -> DataFrame:
    """Return ``queue_name``, ``snapshot_name`` and ``committed_at`` for each committed snapshot."""
    markers_df = listing_df.filter(F.col("object_key").endswith(f"/{COMMIT_MARKER}"))
    return (
        parse_queue_objects(markers_df, root)
        .filter("is_commit")
        .select(
            "queue_name", "snapshot_name", F.col("last_modified").alias("committed_at")
        )
    )


def with_recency_rank(commits_df: DataFrame) -> DataFrame:
    """Add a ``recency`` column that ranks commits within each queue, where 1 is the latest."""
    counts = {
        "_older": RunningAggregate("count", "snapshot_name", WindowFrame.BEFORE),
        "_all": RunningAggregate("count", "snapshot_name", WindowFrame.WHOLE),
    }
    return with_running_aggregates(
        commits_df, ["queue_name"], COMMIT_ORDER, counts
    ).select(*commits_df.columns, (F.col("_all") - F.col("_older")).alias("recency"))


def get_latest_commit_per_queue(
    listing_df: DataFrame, root: str = QUEUE_ROOT
) -> DataFrame:
    """Return the latest commit for each queue, with nulls for queues that have no commits."""
    commit = F.struct(F.col("last_modified").alias("committed_at"), "snapshot_name")
    return (
        parse_queue_objects(listing_df, root)
        .groupBy("queue_name")
        .agg(F.max(F.when(F.col("is_commit"), commit)).alias("newest"))
        .select("queue_name", "newest.snapshot_name", "newest.committed_at")
    )
