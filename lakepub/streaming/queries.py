"""Predefined streaming queries. Each replays a table from a data directory, with restarts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepub.runtime import run_concurrently, union_all
from lakepub.scratch import new_scratch_dir
from lakepub.serving.loading import FEATURE_LAYOUT
from lakepub.serving.publishing import PublishJob, create_alias, read_alias
from lakepub.serving.rehearsal import ServingSandbox
from lakepub.sources.tables import load_lake
from lakepub.streaming import lake
from lakepub.streaming.commits import OBJECT_NOTIFICATION, publish_on_commit
from lakepub.streaming.files import replay_table


def _replay_lake(
    spark: SparkSession, data_dir: str, job_class: type[lake.LakeStreamJob]
) -> DataFrame:
    work_path = new_scratch_dir(spark, "stream")
    job = job_class(spark, f"{work_path}/table")
    replay_table(load_lake(spark, data_dir), job.reads, job.writer, work_path)
    return job.read()


def stream_cleanse_to_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lake as a stream and return the cleansed cache."""
    return _replay_lake(spark, data_dir, lake.CleanseToCache)


def stream_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lake as a stream and return the stored features."""
    return _replay_lake(spark, data_dir, lake.FeatureRefresh)


def stream_entity_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lake as a stream and return each entity's state."""
    return _replay_lake(spark, data_dir, lake.EntityState)


def stream_upsert_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lake as a stream and return the latest record per entity and item."""
    return _replay_lake(spark, data_dir, lake.LatestPerItem)


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lake as a stream and return the deduplicated record versions."""
    return _replay_lake(spark, data_dir, lake.DeduplicateRecords)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lake as a stream and return the activity per hour and kind group."""
    return _replay_lake(spark, data_dir, lake.HourlyActivity)


def stream_publish_on_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the queue listing as object notifications and return the rows each alias serves."""
    sandbox = ServingSandbox(spark, data_dir)
    store = sandbox.empty_store()
    schema = sandbox.snapshot_schema
    jobs = {
        name: PublishJob(queue, store, name, FEATURE_LAYOUT)
        for name, queue in sandbox.queues().items()
    }
    run_concurrently(spark, lambda alias: create_alias(store, alias, schema), jobs)
    publisher = partial(publish_on_commit, publication_for=jobs.get)
    replay_table(
        sandbox.listing,
        OBJECT_NOTIFICATION,
        publisher,
        sandbox.path,
        arrival="last_modified",
    )

    served_dfs = [
        read_alias(store, alias).withColumns(
            {
                "table_alias": F.lit(alias),
                "snapshot_name": F.lit(store.pointer(alias).live_snapshot),
            }
        )
        for alias in jobs
    ]
    template_df = sandbox.snapshot_rows.withColumnRenamed("queue_name", "table_alias")
    return union_all([template_df.filter(F.lit(False)), *served_dfs])
