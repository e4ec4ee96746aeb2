"""Tests for streaming jobs with out-of-order data, small micro-batches and replay after a crash."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lakepub.plans.features import HISTORY_COLUMNS
from lakepub.plans.queries_sql import FEATURES_WITH_IDS
from lakepub.runtime import create_local_dataframe
from lakepub.serving.loading import KeyLayout
from lakepub.serving.publishing import PublishJob, create_alias, read_alias
from lakepub.serving.stores import FolderStore
from lakepub.sources.queries_sql import CLEANSED_RECORDS
from lakepub.sources.tables import load_lake
from lakepub.storage.buckets import BucketedTable
from lakepub.storage.queue import SnapshotQueue
from lakepub.streaming import lake, queries_sql
from lakepub.streaming.commits import OBJECT_NOTIFICATION, publish_on_commit
from lakepub.streaming.files import run_until_caught_up, read_file_stream
from tests.builders import make_lake_df, get_physical_plan, write_lake
from tests.compare import assert_matches_sql, assert_rows_equal

SQL_BY_JOB = {
    lake.CleanseToCache: CLEANSED_RECORDS,
    lake.DeduplicateRecords: queries_sql.DISTINCT_VERSIONS,
    lake.EntityState: queries_sql.ENTITY_STATES,
    lake.HourlyActivity: queries_sql.HOURLY_ACTIVITY,
    lake.LatestPerItem: queries_sql.LATEST_PER_ITEM,
    lake.FeatureRefresh: FEATURES_WITH_IDS,
}


def delete_last_checkpoint_commit(checkpoint_dir):
    """Delete the last commit log entry to simulate a crash between a batch's writes and commit."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


@pytest.mark.parametrize("kind", SQL_BY_JOB)
def test_job_handles_out_of_order_data_and_batch_replay(
    spark, awkward_dir, tmp_path, kind
):
    job = kind(spark, f"{tmp_path}/table")
    landing_dir = f"{tmp_path}/in"
    checkpoint_dir = tmp_path / "progress"
    records_df = load_lake(spark, awkward_dir)
    arrives_first = F.hash("landed_at", "row_id") > 0

    def ingest(df, num_files):
        df.repartition(num_files).write.mode("append").parquet(landing_dir)
        stream = read_file_stream(spark, landing_dir, job.reads, files_per_batch=1)
        run_until_caught_up(
            spark, job.writer(stream), str(checkpoint_dir), partitions=2
        )

    ingest(records_df.filter(arrives_first), num_files=2)
    delete_last_checkpoint_commit(checkpoint_dir)
    ingest(records_df.filter(~arrives_first), num_files=1)
    assert_matches_sql(job.read(), awkward_dir, SQL_BY_JOB[kind])
    assert "Exchange" not in get_physical_plan(job.read())


def test_single_entity_batches_do_not_access_other_buckets(spark, tmp_path):
    def make_batch(entity_ids):
        return make_lake_df(spark, *({"entity_id": e} for e in entity_ids)).select(
            *HISTORY_COLUMNS
        )

    job = lake.FeatureRefresh(spark, str(tmp_path), buckets=8)
    job.revise(make_batch(range(100)), 0)
    history = BucketedTable(spark, f"{tmp_path}/history", ["entity_id"])
    (entity_bucket_file,) = history.read(near=make_batch([7])).inputFiles()
    other_bucket_files = {
        file: file.read_bytes()
        for file in tmp_path.rglob("*.parquet")
        if file.parent.name != entity_bucket_file.split("/")[-2]
    }
    assert len(other_bucket_files) == 14
    # Corrupt the other buckets so that any batch that reads or compacts them fails.
    for file in other_bucket_files:
        file.write_bytes(b"unreadable")
    for batch_id in range(1, 20):
        job.revise(make_batch([7]), batch_id)
    for file, content in other_bucket_files.items():
        file.write_bytes(content)
    expected = [(entity, 0) for entity in range(100)] + [
        (7, count) for count in range(1, 20)
    ]
    assert_rows_equal(job.read().select("entity_id", "prior_count"), expected)


def test_late_record_updates_only_its_entity(spark, tmp_path):
    job = lake.FeatureRefresh(spark, f"{tmp_path}/table")

    def ingest(*records):
        stream = read_file_stream(
            spark, write_lake(spark, tmp_path / "in", *records), job.reads
        )
        run_until_caught_up(spark, job.writer(stream), f"{tmp_path}/progress")
        return job.read().select("row_id", "prior_count", "running_min")

    initial_df = ingest(
        {"row_id": 1, "measure": 5.0}, {"row_id": 2, "entity_id": None, "measure": 9.0}
    )
    assert_rows_equal(initial_df, [(1, 0, 5.0), (2, 0, 9.0)])
    updated_df = ingest({"row_id": 3, "measure": 2.0, "score_text": "0"})
    assert_rows_equal(updated_df, [(1, 1, 2.0), (2, 0, 9.0)])


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    job = lake.CleanseToCache(spark, f"{tmp_path}/table")
    for year in (2024, 2001):
        write_lake(spark, tmp_path / f"in/{year}", {"row_id": year})
        for file in (tmp_path / f"in/{year}").iterdir():
            os.utime(file, (datetime(year, 1, 1).timestamp(),) * 2)
        stream = read_file_stream(spark, f"{tmp_path}/in", job.reads)
        run_until_caught_up(spark, job.writer(stream), f"{tmp_path}/progress")
    assert_rows_equal(job.read().select("row_id"), [(2024,), (2001,)])


def test_only_a_newer_commit_is_published(spark, tmp_path):
    queue = SnapshotQueue(spark, f"{tmp_path}/q")
    store = FolderStore(spark, f"{tmp_path}/store")
    for hour in (1, 2):
        spark.range(hour, hour + 1).write.parquet(f"{tmp_path}/q/run-{hour}")
    create_alias(store, "q", spark.range(0).schema)
    publish_jobs = {"q": PublishJob(queue, store, "q", KeyLayout(["id"]))}

    def notify_and_publish(*markers):
        notifications = [
            (f"queues/{name}/run-{hour}/_SUCCESS", etag, datetime(2024, 1, 1, hour))
            for name, hour, etag in markers
        ]
        create_local_dataframe(
            spark, notifications, OBJECT_NOTIFICATION.ddl
        ).write.mode("append").parquet(f"{tmp_path}/in")
        stream = read_file_stream(spark, f"{tmp_path}/in", OBJECT_NOTIFICATION)
        run_until_caught_up(
            spark, publish_on_commit(stream, publish_jobs.get), f"{tmp_path}/progress"
        )
        return store.pointer("q")

    published_pointer = notify_and_publish(
        ("q", 2, "tag"), ("q", 3, ""), ("unknown", 4, "tag")
    )
    delete_last_checkpoint_commit(tmp_path / "progress")
    assert notify_and_publish(("q", 1, "tag")) == published_pointer
    assert_rows_equal(read_alias(store, "q"), [(2,)])
