"""Entry points that run the feature jobs on a data directory, each in a new scratch directory."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepub.plans import features, medians, profiles
from lakepub.plans.prepare import run_prepare
from lakepub.plans.user_query import publish_query
from lakepub.runtime import union_all
from lakepub.scratch import new_scratch_dir
from lakepub.serving.loading import FEATURE_LAYOUT, KeyLayout
from lakepub.serving.pointers import ROLES
from lakepub.serving.publishing import PublishJob, create_alias, publish, read_alias
from lakepub.serving.restore import get_exported_pointer, restore_store
from lakepub.serving.stores import FolderStore
from lakepub.sources.lake import arrived_between
from lakepub.sources.tables import load_cohort, load_lake, lake_path, read_table
from lakepub.storage.queue import SnapshotQueue

ALIAS = "item_features"

# (run_time, landed_before) for each of the three scheduled cycles.
CYCLES = (
    (datetime(2024, 7, 1, 0, 30), datetime(2024, 7, 1)),
    (datetime(2024, 10, 1, 0, 30), datetime(2024, 10, 1)),
    (datetime(2025, 1, 1, 0, 30), None),
)
LAST_FULL_RUN = datetime(2024, 12, 24)

MONTHLY_SALES_QUERY = """
WITH monthly AS (
    SELECT item_key, coalesce(month(ended_at), 0) AS end_month, count(*) AS row_count,
        count(DISTINCT entity_id) AS entity_count, count_if(kind = 'purchase') AS purchases
    FROM cohort
    WHERE item_key IS NOT NULL
    GROUP BY ALL
)
SELECT monthly.*, CAST(purchases * price AS DECIMAL(38, 2)) AS revenue
FROM monthly LEFT JOIN item_profiles USING (item_key)
"""


def _now() -> datetime:
    return datetime.now(timezone.utc)


def entity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving features from the raw lake without persisting them."""
    return features.compute_entity_features(load_cohort(spark, data_dir))


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration, start and end hour, and end month of every lake record."""
    timestamps_df = load_lake(spark, data_dir).select(
        "row_id", "started_at", "ended_at"
    )
    return timestamps_df.withColumns(features.time_columns())


def entity_history_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lake record's prior count and running minimum per entity, by start time."""
    order = ["started_at", "row_id", "item_key", "measure"]
    return features.with_history(
        load_lake(spark, data_dir).select("entity_id", *order), order
    )


def entity_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort entity's exact median measure and median duration."""
    return medians.compute_entity_medians(load_cohort(spark, data_dir))


def entity_running_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cohort record, compute the exact median duration of its entity's prior records."""
    cohort_df = load_cohort(spark, data_dir).select(
        "entity_id", "row_id", "started_at", "ended_at"
    )
    return medians.with_prior_median_hours(cohort_df)


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find normalised keys shared by multiple items."""
    return profiles.find_key_collisions(read_table(spark, data_dir, "item_profiles"))


def write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the time features to a queue as a timestamped snapshot, and read it back."""
    queue = SnapshotQueue(spark, new_scratch_dir(spark, "queue"))
    return queue.read(queue.write(time_features(spark, data_dir), _now()))


def prepare_feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the prepare job using the cleansed cache, and return the committed snapshot."""
    scratch_dir = new_scratch_dir(spark, "prepare")
    queue = SnapshotQueue(spark, f"{scratch_dir}/queue")
    run_prepare(
        spark,
        ALIAS,
        lake_path(data_dir),
        queue,
        _now(),
        cache_path=f"{scratch_dir}/cache",
    )
    return queue.read()


def lake_to_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare a snapshot, publish it to a copy of the serving store, and read it by alias."""
    scratch_dir = new_scratch_dir(spark, "lake-to-serving")
    queue_path = f"{scratch_dir}/queue"
    run_prepare(
        spark,
        ALIAS,
        lake_path(data_dir),
        queue_path,
        _now(),
        cache_path=f"{scratch_dir}/cache",
    )

    pointer = get_exported_pointer(read_table(spark, data_dir, "table_pointers"), ALIAS)
    store = restore_store(
        read_table(spark, data_dir, "serving_rows"), [pointer], f"{scratch_dir}/store"
    )
    publish(PublishJob(SnapshotQueue(spark, queue_path), store, ALIAS, FEATURE_LAYOUT))
    return read_alias(store, ALIAS)


def scheduled_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare and publish three times as the lake grows, and return the live and standby tables."""
    scratch_dir = new_scratch_dir(spark, "cycles")
    queue = SnapshotQueue(spark, f"{scratch_dir}/queue")
    store = FolderStore(spark, f"{scratch_dir}/store")
    create_alias(store, ALIAS, features.FEATURE_SCHEMA.schema)
    for run_time, landed_before in CYCLES:
        run_prepare(
            spark,
            ALIAS,
            lake_path(data_dir),
            queue,
            run_time,
            landed_before=landed_before,
        )
        publish(PublishJob(queue, store, ALIAS, FEATURE_LAYOUT))
    return union_all(
        read_alias(store, ALIAS, role).select(
            F.lit(role == "live").alias("is_live"), "*"
        )
        for role in ROLES
    )


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the features as of the last full run, then refresh them with records that landed since."""
    cohort_df = load_cohort(spark, data_dir)
    queue = SnapshotQueue(spark, new_scratch_dir(spark, "refresh"))
    baseline_df = cohort_df.filter(arrived_between(None, LAST_FULL_RUN))
    baseline_commit = queue.write(
        features.compute_entity_features(baseline_df, keep=features.RECORD_IDS),
        LAST_FULL_RUN,
    )

    new_records_df = cohort_df.filter(arrived_between(LAST_FULL_RUN, None))
    refreshed_df = features.refresh_features(
        queue.read(baseline_commit), cohort_df, new_records_df
    )
    return queue.read(queue.write(refreshed_df, _now()))


def publish_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the item features to a dedicated queue, publish them, and read them by alias."""
    scratch_dir = new_scratch_dir(spark, "profiles")
    alias = "profile_features"
    queue = SnapshotQueue(spark, f"{scratch_dir}/queue")
    store = FolderStore(spark, f"{scratch_dir}/store")
    features_df = profiles.profile_features(
        read_table(spark, data_dir, "item_profiles")
    )
    queue.write(features_df, _now())
    create_alias(store, alias, features_df.schema)
    publish(PublishJob(queue, store, alias, KeyLayout(["ref_key"])))
    return read_alias(store, alias)


def publish_user_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly item sales query on the lake, publish the result, and read it by alias."""
    scratch_dir = new_scratch_dir(spark, "user-query")
    queue = SnapshotQueue(spark, f"{scratch_dir}/queue")
    store = FolderStore(spark, f"{scratch_dir}/store")
    target = PublishJob(
        queue, store, "monthly_sales", KeyLayout(["item_key", "end_month"])
    )
    inputs = {
        "cohort": load_cohort(spark, data_dir),
        "item_profiles": read_table(spark, data_dir, "item_profiles"),
    }
    publish_query("monthly-sales", inputs, MONTHLY_SALES_QUERY, target)
    return read_alias(store, target.alias)
