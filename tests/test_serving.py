"""Tests for loading, publishing and rollback across all store types."""

import uuid
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakepub.errors import (
    ConcurrentUpdateError,
    InvalidJobError,
    NoCommittedSnapshotError,
    NullKeyError,
    SchemaMismatchError,
)
from lakepub.runtime import create_local_dataframe
from lakepub.serving.adopted import ExternalPointerStore
from lakepub.serving.loading import (
    KeyLayout,
    overwrite_table,
    truncate_and_append,
    upsert_table,
)
from lakepub.serving.pointers import POINTER_DDL, Pointer
from lakepub.serving.publishing import (
    PublishJob,
    create_alias,
    publish,
    publish_all,
    build_publish_report,
    read_alias,
    roll_back,
)
from lakepub.serving.stores import (
    CatalogStore,
    ConnectorStore,
    FolderStore,
    create_wide_column_store,
)
from lakepub.storage.queue import SnapshotQueue
from tests.builders import (
    INJECTED_ERROR_MESSAGE,
    inject_task_failure,
    get_physical_plan,
)
from tests.compare import assert_rows_equal

LAYOUT = KeyLayout(["key"], precedence=["value"])


@pytest.fixture
def table(spark):
    return lambda *rows: create_local_dataframe(spark, rows, "key int, value string")


@pytest.fixture
def folder_store(spark, tmp_path):
    return FolderStore(spark, str(tmp_path / "store"))


@pytest.fixture
def catalog_store(spark, tmp_path):
    store = CatalogStore(
        spark, f"test_{uuid.uuid4().hex}", "orc", {"compression": "zlib"}
    )
    return store.create_namespace(str(tmp_path / "catalog"))


@pytest.fixture
def connector_store(spark, tmp_path, table):
    """Return a store that uses Spark's Parquet source to simulate a database connector."""
    store = ConnectorStore(
        spark, "parquet", lambda name: {"path": f"{tmp_path}/database/{name}"}
    )
    store.overwrite(store.pointer_table, create_local_dataframe(spark, [], POINTER_DDL))
    for name in ("items", "items_a", "items_b"):
        store.overwrite(name, table())
    return store


@pytest.fixture(params=["folder_store", "catalog_store", "connector_store"])
def store(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def queue(spark, tmp_path):
    return SnapshotQueue(spark, str(tmp_path / "queue"))


@pytest.fixture
def commit(queue):
    return lambda df: queue.write(df, datetime(2024, 1, 1, len(queue.commits())))


@pytest.fixture
def job(store, queue, table, commit):
    """Return a publish job whose alias already serves one snapshot."""
    create_alias(store, "items", table().schema)
    commit(table((1, "first")))
    publish_job = PublishJob(queue, store, "items", LAYOUT)
    publish(publish_job)
    return publish_job


def test_publish_swaps_tables_and_is_idempotent(job, table, commit):
    commit(table((2, "loses"), (2, "wins"), (None, "rejected")))
    result = publish(job)
    assert (result.outcome, result.pointer.live_table) == ("swapped", "items_a")
    assert_rows_equal(result.rejected, [(None, "rejected")])
    assert (
        publish(job).outcome
        == publish(job, job.queue.commits()[0]).outcome
        == "unchanged"
    )
    assert_rows_equal(read_alias(job.store, "items"), [(2, "wins")])
    assert_rows_equal(read_alias(job.store, "items", "standby"), [(1, "first")])


def test_rollback_persists_until_newer_snapshot_or_forced_publish(job, table, commit):
    assert not roll_back(job.store, "items")
    commit(table())
    publish(job)
    assert read_alias(job.store, "items").isEmpty()
    assert roll_back(job.store, "items")
    assert publish(job).outcome == "unchanged"
    assert_rows_equal(read_alias(job.store, "items"), [(1, "first")])
    assert (
        job.store.pointer("items").live_snapshot == job.queue.commits()[0].snapshot_name
    )
    assert publish(job, force=True).outcome == "swapped"


def test_partial_load_is_never_served_or_used_for_rollback(
    job, table, commit, monkeypatch
):
    store, append = job.store, job.store.append

    def append_partial_then_fail(name, df):
        append(name, table((9, "partial")))
        raise OSError(INJECTED_ERROR_MESSAGE)

    commit(table((2, "second")))
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match=INJECTED_ERROR_MESSAGE
    ):
        patch.setattr(store, "append", append_partial_then_fail)
        publish(job)
    assert not roll_back(store, "items")
    assert_rows_equal(read_alias(store, "items"), [(1, "first")])
    publish(job)
    assert_rows_equal(read_alias(store, "items"), [(2, "second")])


def test_schema_mismatch_is_rejected_before_any_write(job, table, commit):
    job.store.append("items_a", table((0, "standby")))
    original_pointer = job.store.pointer("items")
    df = table((2, "second"))
    extra_column_df, wrong_type_df = (
        df.withColumn(name, F.lit(1)) for name in ("extra", "value")
    )
    for invalid_df in (df.drop("key"), extra_column_df, wrong_type_df):
        commit(invalid_df)
        with pytest.raises(SchemaMismatchError):
            publish(job)
    assert job.store.pointer("items") == original_pointer
    assert_rows_equal(job.store.read("items_a"), [(0, "standby")])


def test_concurrent_pointer_update_is_not_overwritten(job):
    pointer = job.store.pointer("items")
    job.store.save_pointer(pointer.swapped())
    with pytest.raises(ConcurrentUpdateError):
        job.store.save_pointer(pointer)


def test_alias_without_pointer_is_loaded_in_place(store, queue, table, commit):
    job = PublishJob(queue, store, "items", LAYOUT)
    with pytest.raises(NoCommittedSnapshotError):
        publish(job)
    for key in (1, 2):
        commit(
            table((key, "row")).select("value", "key")
            if key == 2
            else table((key, "row"))
        )
        assert publish(job).outcome == "in_place"
    assert_rows_equal(store.read("items"), [(2, "row")])
    assert store.pointer("items").live_table is None
    assert create_alias(store, "items", table().schema).tables == {"items", "items_b"}
    assert_rows_equal(read_alias(store, "items"), [(2, "row")])


@pytest.mark.parametrize("store", ["catalog_store"], indirect=True)
def test_rerun_repairs_stale_view_after_interrupted_publish(spark, job, table, commit):
    view = f"{job.store.namespace}.items_live"
    commit(table((2, "second")))
    publish(job)
    assert_rows_equal(spark.table(view), [(2, "second")])
    job.store.expose(job.store.pointer("items").swapped())
    assert publish(job).outcome == "unchanged"
    assert_rows_equal(spark.table(view), [(2, "second")])


@pytest.mark.parametrize("store", ["folder_store"], indirect=True)
def test_failing_alias_does_not_block_other_aliases(
    spark, tmp_path, job, table, commit
):
    commit(table((2, "second")))
    idle_job = replace(
        job, alias="idle", queue=SnapshotQueue(spark, str(tmp_path / "none"))
    )
    with pytest.raises(SchemaMismatchError):
        publish_all(
            [replace(job, alias="unfit", layout=KeyLayout(["absent"])), idle_job, job]
        )
    report_df = build_publish_report(
        spark, [idle_job, job], publish_all([idle_job, job])
    )
    assert_rows_equal(
        report_df.select("table_alias", "outcome", "live_rows", "standby_rows"),
        [("idle", "no_snapshot", 0, 0), ("items", "unchanged", 1, 1)],
    )


@pytest.mark.parametrize("store", ["folder_store"], indirect=True)
def test_publish_all_rejects_aliases_sharing_a_table(job):
    job.store.save_pointer(Pointer("other", "other_a", "items_b"))
    with pytest.raises(InvalidJobError, match="items_b"):
        publish_all([job, replace(job, alias="other")])


@pytest.mark.parametrize("store", ["folder_store", "catalog_store"], indirect=True)
def test_failed_overwrite_or_upsert_preserves_existing_rows(store, table):
    overwrite_table(store, "items", table((1, "old"), (1, "loses"), (2, "old")), LAYOUT)
    with pytest.raises(NullKeyError):
        overwrite_table(store, "items", table((None, "new")), LAYOUT)
    with pytest.raises(Exception, match=INJECTED_ERROR_MESSAGE):
        upsert_table(store, "items", inject_task_failure(table((2, "new"))), LAYOUT)
    for _ in range(2):
        upsert_table(store, "items", table((2, "new"), (3, "new")), LAYOUT)
        assert_rows_equal(store.read("items"), [(1, "old"), (2, "new"), (3, "new")])


def test_connector_upsert_drops_duplicates_and_null_keys(connector_store, table):
    upsert_table(
        connector_store, "items", table((1, "a"), (1, "b"), (None, "c")), LAYOUT
    )
    assert_rows_equal(connector_store.read("items"), [(1, "b")])


def test_connector_supports_pointer_table_with_custom_column_names(
    spark, connector_store
):
    column_mapping = {"table_alias": "name", "live_table": "serving"}
    store = ConnectorStore(
        spark, "parquet", connector_store.options_for, "aliases", column_mapping
    )
    existing_df = create_local_dataframe(
        spark, [("items", "items_a", "items_b", *[None] * 6)], POINTER_DDL
    )
    store.overwrite("aliases", existing_df.withColumnsRenamed(column_mapping))
    store.save_pointer(store.pointer("items").swapped())
    stored_df = store.read("aliases").filter("version = 1")
    assert_rows_equal(stored_df.select("name", "serving"), [("items", "items_b")])


def test_external_pointer_table_keeps_three_column_schema(
    spark, store, queue, table, commit, monkeypatch
):
    def make_pointers_df(*rows):
        return create_local_dataframe(
            spark, rows, "name string, serving string, spare string"
        )

    def upsert_pointer(name, df, append=store.append):
        # Parquet has no primary keys, so emulate the database's upsert with an overwrite.
        if name != "aliases":
            return append(name, df)
        return store.overwrite(name, df.union(make_pointers_df(("other", None, "x"))))

    monkeypatch.setattr(store, "append", upsert_pointer)
    store.overwrite(
        "aliases", make_pointers_df(("items", "items_a", None), ("other", None, "x"))
    )
    store.overwrite("items_a", table((1, "old")))
    external_store = ExternalPointerStore(
        store, "aliases", ["name", "serving", "spare"]
    )
    stale_pointer = external_store.pointer("items")
    commit(table((2, "new")))
    assert (
        publish(PublishJob(queue, external_store, "items", LAYOUT)).outcome == "swapped"
    )
    assert_rows_equal(
        store.read("aliases"), [("items", "items", "items_a"), ("other", None, "x")]
    )
    assert_rows_equal(read_alias(external_store, "items"), [(2, "new")])
    with pytest.raises(ConcurrentUpdateError):
        external_store.save_pointer(stale_pointer.swapped())
    assert roll_back(external_store, "items")
    assert_rows_equal(read_alias(external_store, "items"), [(1, "old")])


@pytest.mark.parametrize("store", ["folder_store", "catalog_store"], indirect=True)
def test_failed_in_place_publish_preserves_existing_rows(
    store, queue, table, commit, monkeypatch
):
    job = PublishJob(queue, store, "items", LAYOUT)
    publish(job, commit(table((1, "old"))))
    monkeypatch.setattr(
        queue, "read", lambda commit: inject_task_failure(table((2, "new")))
    )
    with pytest.raises(Exception, match=INJECTED_ERROR_MESSAGE):
        publish(job, commit(table((2, "new"))))
    assert_rows_equal(read_alias(store, "items"), [(1, "old")])


def test_load_sorts_by_key_across_files(folder_store, as_if_large, tmp_path, table):
    truncate_and_append(
        folder_store, "t", table(*((-key, "v") for key in range(200))), LAYOUT
    )
    files = sorted(tmp_path.rglob("part-*"))
    assert len(files) > 1
    assert [k for f in files for k in pq.read_table(f)["key"].to_pylist()] == list(
        range(-199, 1)
    )


def test_sorting_within_partitions_avoids_second_shuffle(table):
    for global_order, expected_shuffles in ((True, 2), (False, 1)):
        layout = replace(LAYOUT, global_order=global_order)
        sorted_df = layout.in_key_order(layout.winners(table((2, "a"), (1, "b"))))
        assert get_physical_plan(sorted_df).count(") Exchange") == expected_shuffles


def test_load_without_keys_keeps_every_row(folder_store, table):
    df = table((1, "a"), (1, "a"), (None, "b"))
    truncate_and_append(folder_store, "t", df, KeyLayout([]))
    assert_rows_equal(folder_store.read("t"), df)


def test_wide_column_store_passes_options_to_connector(spark):
    store = create_wide_column_store(spark, "east", "features", options={"ttl": "60"})
    assert store.connector == "org.apache.spark.sql.cassandra"
    assert store.options_for("items_a") == {
        "cluster": "east",
        "keyspace": "features",
        "table": "items_a",
        "confirm.truncate": "true",
        "spark.cassandra.output.batch.size.rows": "10000",
        "spark.cassandra.output.concurrent.writes": "50",
        "ttl": "60",
    }
