"""Reports on a bucket and its snapshot queues, computed from the object listing alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakepub.functions.addresses import ancestor_folders, folder_depth, parent_folder
from lakepub.functions.times import epoch_hours, hour_start
from lakepub.functions.values import fill_default
from lakepub.operators.lookup import lookup_join
from lakepub.operators.running import (
    WindowFrame,
    RunningAggregate,
    with_running_aggregates,
)
from lakepub.scratch import materialize
from lakepub.storage.commits import (
    COMMIT_ORDER,
    QUEUE_ROOT,
    commits,
    get_latest_commit_per_queue,
    parse_queue_objects,
)

SMALL_OBJECT_BYTES = 1024 * 1024


def compute_queue_staleness(listing_df: DataFrame, root: str = QUEUE_ROOT) -> DataFrame:
    """Return each queue's latest commit and its ``age_seconds`` as of the bucket's last write."""
    as_of = listing_df.agg(F.max("last_modified")).scalar()
    age = (as_of - F.col("committed_at")).cast("long")
    return get_latest_commit_per_queue(listing_df, root).withColumn("age_seconds", age)


def find_abandoned_snapshots(
    listing_df: DataFrame, root: str = QUEUE_ROOT
) -> DataFrame:
    """Find uncommitted snapshot folders, flagged ``superseded`` if the queue has a later commit."""
    folders_df = (
        parse_queue_objects(listing_df, root)
        .filter(F.isnotnull("snapshot_name"))
        .groupBy("queue_name", "snapshot_name")
        .agg(
            F.count("*").alias("object_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("last_modified").alias("last_write"),
            F.bool_or("is_commit").alias("is_committed"),
        )
    )
    abandoned_df = materialize(
        folders_df.filter(~F.col("is_committed")).drop("is_committed")
    )
    last_commit = F.max("committed_at").alias("last_commit")
    last_commits_df = commits(listing_df, root).groupBy("queue_name").agg(last_commit)
    is_superseded = fill_default(F.col("last_commit") > F.col("last_write"), False)
    return lookup_join(abandoned_df, last_commits_df, ["queue_name"]).select(
        *abandoned_df.columns, is_superseded.alias("superseded")
    )


def find_missed_runs(listing_df: DataFrame, root: str = QUEUE_ROOT) -> DataFrame:
    """Find each queue's ranges of consecutive hours in which no committed run started."""
    run_hours_df = (
        commits(listing_df, root)
        .select(
            "queue_name", epoch_hours(_parse_run_hour("snapshot_name")).alias("hour")
        )
        .distinct()
        .filter(F.isnotnull("hour"))
    )
    aggregates = {"previous": RunningAggregate("max", "hour", WindowFrame.BEFORE)}
    gap_start = F.col("previous") + 1
    gap_end = F.col("hour") - 1
    return (
        with_running_aggregates(
            materialize(run_hours_df), ["queue_name"], ["hour"], aggregates
        )
        .filter(gap_start <= gap_end)
        .select(
            "queue_name",
            hour_start(gap_start).alias("first_hour"),
            hour_start(gap_end).alias("last_hour"),
            (gap_end - gap_start + 1).alias("missed_hours"),
        )
    )


def _parse_run_hour(name_col: str) -> Column:
    """Parse 'YYYYMMDD-HHMMSS.parquet' to the hour, returning null for an invalid name or time."""
    is_run_name = F.col(name_col).rlike(
        r"\A(?!0000)\d{8}-\d\d[0-5]\d[0-5]\d\.parquet\z"
    )
    year, month, day, hour = (
        F.substring(name_col, start, length).try_cast("int")
        for start, length in ((1, 4), (5, 2), (7, 2), (10, 2))
    )
    return F.when(
        is_run_name,
        F.try_make_timestamp_ntz(year, month, day, hour, F.lit(0), F.lit(0)),
    )


def compute_snapshot_live_intervals(
    listing_df: DataFrame, root: str = QUEUE_ROOT
) -> DataFrame:
    """Compute each snapshot's live interval, assuming the publisher runs every hour on the hour.

    Both bounds are null for a snapshot that was superseded before the next publisher run.
    """
    commit_hour = epoch_hours("committed_at")
    publish_hour = commit_hour + (hour_start(commit_hour) < F.col("committed_at")).cast(
        "int"
    )
    commits_df = commits(listing_df, root)
    published_df = (
        commits_df.groupBy("queue_name", publish_hour.alias("run"))
        .agg(F.max(F.struct(*COMMIT_ORDER))["snapshot_name"].alias("snapshot_name"))
        .withColumn("latest_first", -F.col("run"))
    )
    aggregates = {"next_run": RunningAggregate("min", "run", WindowFrame.BEFORE)}
    intervals_df = with_running_aggregates(
        materialize(published_df), ["queue_name"], ["latest_first"], aggregates
    )
    return commits_df.join(
        intervals_df, ["queue_name", "snapshot_name"], "left"
    ).select(
        *commits_df.columns,
        hour_start("run").alias("live_from"),
        hour_start("next_run").alias("live_until"),
    )


def summarize_storage_by_folder(
    listing_df: DataFrame, small_object_bytes: int = SMALL_OBJECT_BYTES
) -> DataFrame:
    """Roll up object counts, total bytes and last write time for folders at every depth.

    Objects are pre-aggregated by parent folder so only the subtotals are exploded to ancestors.
    """
    is_small = (F.col("size_bytes") > 0) & (F.col("size_bytes") < small_object_bytes)
    parent_totals_df = listing_df.groupBy(
        parent_folder("object_key").alias("parent")
    ).agg(
        F.count("*").alias("object_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.count_if(is_small).alias("small_objects"),
        F.max("last_modified").alias("last_write"),
    )
    return (
        parent_totals_df.withColumn("folder", F.explode(ancestor_folders("parent")))
        .groupBy("folder")
        .agg(
            folder_depth("folder").alias("folder_depth"),
            *(
                F.sum(name).alias(name)
                for name in ("object_count", "total_bytes", "small_objects")
            ),
            F.max("last_write").alias("last_write"),
        )
    )
