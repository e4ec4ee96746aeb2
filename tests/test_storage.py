"""Tests for snapshot queues, versioned datasets, object listing, deletion and JSON export."""

import json
import math
import os
import sys
from bisect import bisect_right
from datetime import datetime, timezone
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyarrow import fs
from pyspark import TaskContext, cloudpickle

from lakepub.errors import InvalidJobError, MissingTableError, NoCommittedSnapshotError
from lakepub.runtime import create_local_dataframe
from lakepub.storage import listing, paths, queries
from lakepub.storage.buckets import BucketedTable
from lakepub.storage.deletion import delete_objects
from lakepub.storage.expiry import (
    execute_expiry_plan,
    expire_snapshots,
    plan_expiry,
    plan_version_expiry,
)
from lakepub.storage.listing import list_objects
from lakepub.storage.pages import (
    DirectoryPageFetcher,
    S3PageFetcher,
    list_objects_paginated,
    resume_inventory,
)
from lakepub.storage.queue import Commit, SnapshotQueue
from lakepub.storage.tasks import open_root, write_file_atomic
from lakepub.storage.versions import VersionedDataset
from tests.builders import (
    INJECTED_ERROR_MESSAGE,
    inject_task_failure,
    get_physical_plan,
)
from tests.by_hand import read_table_rows
from tests.compare import assert_rows_equal

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def make_files(root, mtime_by_key):
    for key, mtime in mtime_by_key.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).touch()
        os.utime(root / key, (mtime, mtime))
    return str(root)


def list_keys(root):
    return sorted(
        str(path.relative_to(root)) for path in root.rglob("*") if path.is_file()
    )


def make_delete_fn(root, protected=()):
    def delete_keys(keys):
        for key in set(keys) - set(protected):
            if (root / key).is_file():
                (root / key).unlink()
        return {key: "PermissionError" for key in keys if key in protected}

    return delete_keys


def test_latest_snapshot_is_selected_by_commit_time(spark, tmp_path):
    files = {"a/_SUCCESS": 40, "b/_SUCCESS": 40, "c/_SUCCESS": 10, "d/part-0": 50}
    files |= {"e/_SUCCESS.tmp": 60, "f/deep/_SUCCESS": 70, "_SUCCESS": 80}
    queue = SnapshotQueue(spark, make_files(tmp_path, files))
    assert [commit.snapshot_name for commit in queue.commits()] == ["c", "a", "b"]
    assert queue.newest() == Commit(datetime(1970, 1, 1, 0, 0, 40), "b")


def test_large_queue_is_listed_with_few_py4j_calls(spark, tmp_path):
    invalid_markers = ("_SUCCESS.tmp", "deep/_SUCCESS", "_SUCCESS/file", "part-0")
    files = {f"{n}/{invalid_markers[n % 4]}": 9000 for n in range(5000)}
    files |= {f"{n}/_SUCCESS": 5000 - abs(n - 1200) for n in range(0, 5000, 4)}
    queue = SnapshotQueue(spark, make_files(tmp_path / "a [b] %41 *", files))
    gateway = spark.sparkContext._gateway._gateway_client
    with patch.object(
        gateway, "send_command", wraps=gateway.send_command
    ) as send_command_spy:
        commits = queue.commits()
    assert (len(commits), commits[-1].snapshot_name) == (1250, "1200")
    assert (
        sum(call.args[0].startswith("c") for call in send_command_spy.call_args_list)
        < 20
    )


def test_finds_commits_in_flat_object_store_listing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(paths, "_FOLDER_SCHEMES", set())
    files = {"a; é/_SUCCESS": 2, "b/_SUCCESS": 1, "c/deep/_SUCCESS": 3, "_SUCCESS": 4}
    queue = SnapshotQueue(spark, make_files(tmp_path, files))
    assert [commit.snapshot_name for commit in queue.commits()] == ["b", "a; é"]


def test_failed_write_commits_nothing(spark, tmp_path):
    queue = SnapshotQueue(spark, str(tmp_path / "queue"))
    with pytest.raises(Exception, match=INJECTED_ERROR_MESSAGE):
        queue.write(inject_task_failure(spark.range(3)), datetime(2024, 1, 1))
    with pytest.raises(NoCommittedSnapshotError):
        queue.read()


def test_queue_rejects_empty_path_and_path_traversal(spark, tmp_path):
    with pytest.raises(InvalidJobError):
        SnapshotQueue(spark, "")
    with pytest.raises(InvalidJobError):
        SnapshotQueue(spark, str(tmp_path)).read(Commit(datetime(2024, 1, 1), ".."))


def test_partially_written_version_is_never_read(spark, tmp_path):
    dataset = VersionedDataset(spark, str(tmp_path))
    spark.range(9).write.parquet(f"{tmp_path}/unrelated")
    with pytest.raises(MissingTableError):
        dataset.read()
    dataset.replace(spark.range(1))
    make_files(tmp_path, {"0000000001-full-stopped/part-0.parquet": 0})
    with pytest.raises(Exception, match=INJECTED_ERROR_MESSAGE):
        dataset.replace(inject_task_failure(spark.range(5)))
    previous_df = dataset.read()
    dataset.replace(dataset.read().union(spark.range(7, 8)))
    assert_rows_equal(dataset.read(), [(0,), (7,)])
    assert_rows_equal(previous_df, [(0,)])


def test_append_compacts_equal_sized_parts_and_skips_replayed_batches(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), ["id"], buckets=1)
    for batch_id in (0, 1, 1, 2, 3, 3, 4, 5, 6, 7, 8):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert sorted(
        int(file.split("/")[-3][:10]) for file in table.read().inputFiles()
    ) == [3, 7, 8]
    assert_rows_equal(table.read(), spark.range(9))


def test_merge_rewrites_only_affected_buckets_and_old_files_expire(spark, tmp_path):
    def union_distinct(stored_df, batch_df):
        return stored_df.union(batch_df).distinct()

    table = BucketedTable(spark, f"{tmp_path}/data", ["id"], buckets=8)
    table.merge(spark.range(100), union_distinct)
    original_files = set(table.read().inputFiles())
    with pytest.raises(Exception, match=INJECTED_ERROR_MESSAGE):
        table.merge(
            spark.range(200), lambda stored_df, batch_df: inject_task_failure(batch_df)
        )
    BucketedTable(spark, f"{tmp_path}/data", ["id"], buckets=3).merge(
        spark.range(100, 101), union_distinct
    )
    assert len(original_files & set(table.read().inputFiles())) == 7
    assert "Exchange" not in get_physical_plan(table.read())

    plan_df = plan_version_expiry(list_objects(spark, str(tmp_path)), datetime.max)
    assert plan_df.filter("object_key LIKE '%.parquet'").count() == 1
    execute_expiry_plan(plan_df, make_delete_fn(tmp_path), "data/")
    assert_rows_equal(table.read(), spark.range(101))


def test_listing_is_complete_when_walks_hit_key_limit(spark, tmp_path):
    keys = [f"flat/{number}" for number in range(2500)]
    keys += [f"tree/{a}/{b}/{c}/_hidden" for a in "xyz" for b in "xyz" for c in "xy"]
    root = make_files(tmp_path, dict.fromkeys([*keys, "trek", "other/skipped"], 60))
    objects_df = list_objects(
        spark, f"file://{root}", ["flat/", "tre", "absent/"], keys_per_walk=3
    )
    prefixes = {"f": "flat/", "t": "tre"}
    mtime = datetime(1970, 1, 1, 0, 1)
    assert_rows_equal(
        objects_df, [(prefixes[key[0]], key, 0, mtime) for key in [*keys, "trek"]]
    )


def test_walk_lists_remote_filesystem(tmp_path, monkeypatch):
    make_files(tmp_path, {"bucket/a/b/_c": 1, "bucket/a/d": 2})
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(listing, "open_root", lambda root: (remote_fs, "bucket"))
    entries = listing._walk(
        "s3a://bucket", 10, True, iter([("a/", "a/"), ("x/", "x/")])
    )
    assert_rows_equal(
        entries, [("a/", "a/b/_c", 0, 1_000_000), ("a/", "a/d", 0, 2_000_000)]
    )


def test_listing_is_empty_when_directory_prefix_is_a_file(spark, tmp_path):
    assert list_objects(spark, make_files(tmp_path, {"file": 0}), ["file/"]).isEmpty()


def test_listing_error_fails_the_job(spark, tmp_path):
    root = make_files(tmp_path, {"readable/file": 0})
    with pytest.raises(Exception, match="File name too long"):
        list_objects(spark, root, ["readable/", "x" * 300 + "/"])
    with pytest.raises(InvalidJobError):
        list_objects(spark, f"{root}/mistyped")


def test_paginated_listing_splits_flat_directory_across_tasks(spark):
    keys = [f"flat/part-{number:06d}" for number in range(60_000)] + ["flat/é", "other"]

    def fetch_page(prefix, start_after, limit):
        assert limit <= 1000
        start = bisect_right(keys, start_after)
        task_id = TaskContext.get().taskAttemptId()
        return [
            (key, task_id, 0)
            for key in keys[start : start + limit]
            if key.startswith(prefix)
        ]

    objects_df = list_objects_paginated(
        spark, fetch_page, ["flat/"], keys_per_range=2000
    )
    assert_rows_equal(objects_df.select("object_key"), zip(keys[:-1]))
    assert (
        max(count for _, count in objects_df.groupBy("size_bytes").count().collect())
        < 15_000
    )


def test_inventory_resumes_after_its_last_key(spark, tmp_path):
    keys = [
        "a-",
        "a.b",
        "a/.c",
        "a/b/c",
        "a/b0",
        "a_b",
        *(f"f/{n:04d}" for n in range(1500)),
        "é",
    ]
    fetcher = DirectoryPageFetcher(
        make_files(tmp_path / "bucket", dict.fromkeys(keys, 0))
    )
    assert [key for key, _, _ in fetcher("a/b", "", 9)] == ["a/b/c", "a/b0"]

    def fetch_page(prefix, start_after, limit):
        assert start_after >= "a/b/c"
        return fetcher(prefix, start_after, limit)

    def fetch_page_with_failure(prefix, start_after, limit):
        assert start_after < "f", INJECTED_ERROR_MESSAGE
        return fetcher(prefix, start_after, limit)

    stored_df = create_local_dataframe(spark, zip(keys[:4]), "object_key string")
    inventory_df = resume_inventory(stored_df, fetch_page, f"{tmp_path}/inventory")
    assert_rows_equal(
        inventory_df, [(key, index, index > 4) for index, key in enumerate(keys, 1)]
    )
    with pytest.raises(Exception, match=INJECTED_ERROR_MESSAGE):
        resume_inventory(stored_df, fetch_page_with_failure, f"{tmp_path}/unfinished")
    assert not (tmp_path / "unfinished").exists()


def test_s3_pagination_continues_after_empty_page():
    def list_objects_v2(Bucket, Prefix, StartAfter, MaxKeys, ContinuationToken=None):
        if ContinuationToken is None:
            return {"IsTruncated": True, "NextContinuationToken": "next"}
        mtime = datetime.fromtimestamp(1, timezone.utc)
        return {
            "Contents": [
                {
                    "Key": Bucket + Prefix + StartAfter,
                    "Size": MaxKeys,
                    "LastModified": mtime,
                }
            ]
        }

    fetcher = S3PageFetcher(
        lambda: SimpleNamespace(list_objects_v2=list_objects_v2), "b"
    )
    assert fetcher("p", "a", 7) == [("bpa", 7, 1_000_000)]


def test_deletion_is_batched_and_request_error_fails_whole_batch(spark):
    def fail_with_batch_size(keys):
        raise OSError(len(keys))

    requests_df = spark.range(1200 * spark.sparkContext.defaultParallelism)
    report_df = delete_objects(
        requests_df.selectExpr("concat('in/', id) AS object_key"),
        "in",
        fail_with_batch_size,
    )
    assert report_df.filter("outcome = 'failed'").count() == requests_df.count()
    batch_sizes = [
        int(error[len("OSError(") : -1])
        for (error,) in report_df.select("error").distinct().collect()
    ]
    assert max(batch_sizes) == 1000


def test_deletion_is_restricted_to_directory_and_reports_failures(spark, tmp_path):
    make_files(
        tmp_path, dict.fromkeys(["in/a", "in/locked", "in/sub/b", "inside/c", "top"], 0)
    )
    keys_by_outcome = {
        "deleted": ["in/a", "in/gone", "in/sub"],
        "refused": ["inside/c", "in/../top", "in/sub/", "/in/a", ""],
        "failed": ["in/locked"],
    }
    expected = [
        (key, outcome) for outcome, keys in keys_by_outcome.items() for key in keys
    ]
    requests_df = create_local_dataframe(
        spark, [*expected * 2, (None, None)], "object_key string, why string"
    )
    for _ in range(2):
        report_df = delete_objects(
            requests_df, "in", make_delete_fn(tmp_path, protected=["in/locked"])
        )
        assert_rows_equal(report_df.drop("error"), expected)
    assert "PermissionError" in report_df.dropna().first().error
    assert list_keys(tmp_path) == ["in/locked", "in/sub/b", "inside/c", "top"]


def test_expiry_retains_snapshot_data_when_marker_deletion_fails(spark, tmp_path):
    files = {
        f"queues/q/{s}/{name}": s for s in (1, 2, 3) for name in ("_SUCCESS", "part")
    }
    objects_df = list_objects(
        spark, make_files(tmp_path, files | {"queues/q/0/part": 0})
    )
    report_df = expire_snapshots(
        objects_df, make_delete_fn(tmp_path, ["queues/q/2/_SUCCESS"]), keep=1
    )
    retained_df = report_df.filter("outcome <> 'deleted'").drop("error")
    assert_rows_equal(
        retained_df, [("queues/q/2/_SUCCESS", "failed"), ("queues/q/2/part", "held")]
    )
    assert set(files) - set(list_keys(tmp_path)) == {
        "queues/q/1/_SUCCESS",
        "queues/q/1/part",
    }
    assert (tmp_path / "queues/q/0/part").exists()
    with pytest.raises(InvalidJobError):
        plan_expiry(objects_df, keep=0)


def test_version_expiry_deletes_only_superseded_versions(spark, tmp_path):
    table = VersionedDataset(spark, f"{tmp_path}/data/table")
    append_only_table = VersionedDataset(spark, f"{tmp_path}/data/log")
    writes = [table.replace, table.append] * 2 + [append_only_table.append] * 2
    for number, write in enumerate(writes):
        write(spark.range(number, number + 1))
    make_files(tmp_path, {"data/table/0000000009-full-running/part": 0})
    objects_df = list_objects(spark, str(tmp_path))
    assert plan_version_expiry(objects_df, datetime(2000, 1, 1)).isEmpty()

    execute_expiry_plan(
        plan_version_expiry(objects_df, datetime.max), make_delete_fn(tmp_path), "data/"
    )
    remaining_versions = {int(key[:10]) for key in list_keys(tmp_path / "data/table")}
    assert remaining_versions == {2, 3, 9}
    assert_rows_equal(table.read().union(append_only_table.read()), spark.range(2, 6))


def test_failed_atomic_write_keeps_original_and_removes_temp_file(tmp_path):
    def yield_chunk_then_fail():
        yield b"new"
        raise OSError(INJECTED_ERROR_MESSAGE)

    filesystem, base_path = open_root(f"file:{tmp_path}")
    write_file_atomic(filesystem, f"{base_path}/a/b", [b"old"])
    with pytest.raises(OSError, match=INJECTED_ERROR_MESSAGE):
        write_file_atomic(filesystem, f"{base_path}/a/b", yield_chunk_then_fail())
    assert list_keys(tmp_path) == ["a/b"] and (tmp_path / "a/b").read_bytes() == b"old"


def test_json_export_is_lossless(spark, data_dir):
    def to_json_value(value):
        if isinstance(value, float) and not math.isfinite(value):
            return json.dumps(value)
        return str(value) if isinstance(value, datetime) else value

    expected = [
        {k: to_json_value(v) for k, v in row.items()}
        for row in read_table_rows(data_dir, "lake_records")
    ]
    lines = queries.rows_to_json(spark, data_dir).collect()
    assert_rows_equal(
        [sorted(json.loads(line.json_text).items()) for line in lines],
        [sorted(row.items()) for row in expected],
    )
    assert_rows_equal(
        [line[:5] for line in lines],
        [
            (row["row_id"], row["payload"], row["started_at"], row["ended_at"], 13)
            for row in expected
        ],
    )
