"""Query entry points that run each report against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakepub.reports import estimates, features, lake, queues
from lakepub.scratch import new_scratch_dir
from lakepub.serving.loading import FEATURE_LAYOUT
from lakepub.sources.tables import load_cohort, load_lake, read_table
from lakepub.storage.commits import commits

PATTERN_COLUMNS = (
    "row_id",
    "entity_id",
    "item_key",
    "measure",
    "kind",
    "score_text",
    "tier",
    "tags",
    "started_at",
    "ended_at",
)


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and quarantine the lake rows rejected by each filter in the prepare job."""
    return lake.filter_funnel(
        load_lake(spark, data_dir), new_scratch_dir(spark, "quarantine")
    )


def lake_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, empty, present and distinct values in each lake column."""
    return lake.profile_columns(load_lake(spark, data_dir))


def presence_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lake records by their combination of present and missing fields."""
    return lake.count_presence_patterns(load_lake(spark, data_dir), PATTERN_COLUMNS)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize by day how many hourly prepare runs late-arriving records missed."""
    return lake.summarize_late_arrivals(load_lake(spark, data_dir))


def clip_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize durations per tier after removing outliers."""
    return lake.summarize_clipped_durations(load_cohort(spark, data_dir))


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate entity, item and serving key cardinalities for sizing the serving tables."""
    return estimates.estimate_key_counts(load_cohort(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of duration per month."""
    return estimates.estimate_duration_quantiles(load_cohort(spark, data_dir))


def approx_hot_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which entities account for at least 1% of lake rows."""
    return estimates.estimate_frequent_values(
        load_lake(spark, data_dir), "entity_id", share=0.01
    )


def latest_per_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest committed snapshot and its age for each queue in the bucket."""
    return queues.compute_queue_staleness(read_table(spark, data_dir, "bucket_objects"))


def abandoned_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uncommitted snapshot folders left in the bucket by failed runs."""
    return queues.find_abandoned_snapshots(
        read_table(spark, data_dir, "bucket_objects")
    )


def missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the run history of each hourly job that writes to the bucket."""
    return queues.find_missed_runs(read_table(spark, data_dir, "bucket_objects"))


def snapshot_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the interval, if any, during which each committed snapshot was live."""
    return queues.compute_snapshot_live_intervals(
        read_table(spark, data_dir, "bucket_objects")
    )


def storage_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up object counts and sizes for every folder in the bucket."""
    return queues.summarize_storage_by_folder(
        read_table(spark, data_dir, "bucket_objects")
    )


def audit_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each queued snapshot for rows that a load would reject or overwrite."""
    snapshot_df = read_table(spark, data_dir, "snapshot_rows")
    commits_df = commits(read_table(spark, data_dir, "queue_objects"))
    return features.audit_snapshots(snapshot_df, commits_df, FEATURE_LAYOUT)


def feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each key's feature change history across committed snapshots."""
    snapshot_df = read_table(spark, data_dir, "snapshot_rows")
    commits_df = commits(read_table(spark, data_dir, "queue_objects"))
    return features.build_feature_history(snapshot_df, commits_df, FEATURE_LAYOUT)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature distribution drift between each alias's live and standby tables."""
    pointers_df = read_table(spark, data_dir, "table_pointers")
    serving_df = read_table(spark, data_dir, "serving_rows")
    return features.compute_feature_drift(
        pointers_df, serving_df, FEATURE_LAYOUT.precedence
    )
