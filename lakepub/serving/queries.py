"""Entry points that run the serving jobs against a data directory.

The directory contains exports of the queues and the serving store. Each query restores what it
needs into a new scratch directory, runs there, and returns the result read from the store.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepub.errors import NoCommittedSnapshotError
from lakepub.functions.times import month_of_year
from lakepub.operators.keyed import diff_by_key, classify_upsert_keys
from lakepub.runtime import (
    collect_bounded,
    run_concurrently,
    create_local_dataframe,
    union_all,
)
from lakepub.serving import loading
from lakepub.serving.adopted import POINTER_COLUMNS
from lakepub.serving.enrich import attach_features
from lakepub.serving.loading import FEATURE_LAYOUT, KeyLayout
from lakepub.serving.pointers import ROLES, group_disjoint_aliases
from lakepub.serving.publishing import (
    PublishJob,
    create_alias,
    publish,
    publish_all,
    build_publish_report,
    read_alias,
    roll_back,
)
from lakepub.serving.rehearsal import ServingSandbox
from lakepub.serving.stores import ServingStore
from lakepub.sources.tables import load_lake, read_table
from lakepub.storage.commits import get_latest_commit_per_queue

ALIAS = "item_features"


def read_alias_tables(store: ServingStore, alias: str) -> DataFrame:
    """Union an alias's one or two tables, adding ``table_name`` and ``is_live`` columns."""
    pointer = store.pointer(alias)
    return union_all(
        _with_labels(
            store.read(table), table_name=table, is_live=table == pointer.table("live")
        )
        for table in sorted(pointer.tables)
    )


def _with_labels(df: DataFrame, **labels: object) -> DataFrame:
    return df.select(*(F.lit(value).alias(name) for name, value in labels.items()), "*")


def scan_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the main queue's latest committed snapshot, or return no rows if it has no commits."""
    sandbox = ServingSandbox(spark, data_dir)
    queue = sandbox.queues([ALIAS])[ALIAS]
    if not queue.commits():
        return create_local_dataframe(spark, [], sandbox.snapshot_schema.toDDL())
    return queue.read()


def publish_blue_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the main queue's latest snapshot and return the alias's live and standby tables."""
    job = ServingSandbox(spark, data_dir).publication(ALIAS)
    with suppress(NoCommittedSnapshotError):
        publish(job)
    return read_alias_tables(job.store, ALIAS)


def publish_all_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every alias from the queue with the same name and report each outcome."""
    sandbox = ServingSandbox(spark, data_dir)
    queue_rows = collect_bounded(sandbox.snapshot_rows.select("queue_name").distinct())
    aliases = sorted({*sandbox.pointers, *(row.queue_name for row in queue_rows)})
    queues = sandbox.queues(aliases)
    jobs = []
    for index, group in enumerate(
        group_disjoint_aliases(map(sandbox.pointer, aliases))
    ):
        store = sandbox.store(group, namespace=f"store-{index}")
        jobs += [
            PublishJob(queues[alias], store, alias, FEATURE_LAYOUT) for alias in group
        ]
    return build_publish_report(spark, jobs, publish_all(jobs))


def publish_two_key_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one snapshot under two aliases with different keys, and read both."""
    sandbox = ServingSandbox(spark, data_dir)
    queue = sandbox.queues([ALIAS])[ALIAS]
    store = sandbox.empty_store()
    precedence = (*FEATURE_LAYOUT.precedence, "end_month")
    keys = {"by_month": ("item_key", "end_month"), "by_kind": ("item_key", "has_kind")}
    for alias in keys:
        create_alias(store, alias, sandbox.snapshot_schema)
    publish_all(
        [PublishJob(queue, store, a, KeyLayout(keys[a], precedence)) for a in keys]
    )
    return union_all(
        _with_labels(read_alias(store, alias), table_alias=alias) for alias in keys
    )


def load_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace one regional table with its queue's latest snapshot, and read the table back."""
    table = "regional_features_a"
    queue, store = ServingSandbox(spark, data_dir).queue_and_table(
        "regional_features", table
    )
    with suppress(NoCommittedSnapshotError):
        loading.load_newest_snapshot(store, table, queue, FEATURE_LAYOUT)
    return store.read(table)


def upsert_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest snapshot into a table, and return the table with each row's ``origin``."""
    table = "item_features_a"
    keys = list(FEATURE_LAYOUT.keys)
    queue, store = ServingSandbox(spark, data_dir).queue_and_table(ALIAS, table)
    existing_df = store.read(table)
    if not queue.commits():
        return existing_df.withColumn("origin", F.lit("kept"))
    snapshot_df = queue.read()
    loading.upsert_table(store, table, snapshot_df, FEATURE_LAYOUT)
    return store.read(table).join(
        classify_upsert_keys(existing_df, snapshot_df, keys), keys
    )


def load_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a catalog table of all items with the active ones, and read the table back."""
    return _reload_with_active_items(spark, data_dir, loading.overwrite_table)


def load_truncate_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate a catalog table of all items, append the active ones, and read the table back."""
    return _reload_with_active_items(spark, data_dir, loading.truncate_and_append)


def _reload_with_active_items(
    spark: SparkSession, data_dir: str, load_fn: Callable
) -> DataFrame:
    profiles_df = read_table(spark, data_dir, "item_profiles")
    store = ServingSandbox(spark, data_dir).catalog_store()
    store.overwrite("items", profiles_df)
    load_fn(store, "items", profiles_df.filter("is_active"), KeyLayout(["item_key"]))
    return store.read("items")


def read_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the live and standby rows of every alias, including two that may have no pointer."""
    sandbox = ServingSandbox(spark, data_dir)
    aliases = sorted({*sandbox.pointers, "trial_features", "unknown_features"})
    store = sandbox.store(aliases)

    def read_all_roles(alias: str) -> DataFrame:
        pointer = store.pointer(alias)
        return union_all(
            _with_labels(
                read_alias(store, alias, role),
                table_alias=alias,
                table_role=role,
                table_name=pointer.table(role),
            )
            for role in ROLES
        )

    return union_all(map(read_all_roles, aliases))


def rollback_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back every alias that has a usable standby table, then read all aliases."""
    sandbox = ServingSandbox(spark, data_dir)
    if not sandbox.pointers:
        empty_df = sandbox.live_rows(ALIAS).filter(F.lit(False))
        return _with_labels(empty_df, table_alias="", live_table="", rolled_back=False)
    store = sandbox.store(sandbox.pointers)

    def roll_back_and_read(alias: str) -> DataFrame:
        rolled_back = roll_back(store, alias)
        df = read_alias(store, alias)
        live_table = store.pointer(alias).table("live")
        return _with_labels(
            df, table_alias=alias, live_table=live_table, rolled_back=rolled_back
        )

    return union_all(run_concurrently(spark, roll_back_and_read, sandbox.pointers))


def adopt_pointer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and roll back using an existing pointer table.

    Return each alias's pointer and its live and standby row counts after each phase.
    """
    sandbox = ServingSandbox(spark, data_dir)
    queues, jobs = sandbox.queues(sandbox.pointers), []
    for index, group in enumerate(group_disjoint_aliases(sandbox.pointers.values())):
        store = sandbox.adopted_store(group, namespace=f"store-{index}")
        jobs += [
            PublishJob(queues[alias], store, alias, FEATURE_LAYOUT) for alias in group
        ]

    def get_alias_state(phase: str, job: PublishJob) -> tuple:
        pointer = job.store.pointer(job.alias)
        counts = (job.store.read(pointer.table(role)).count() for role in ROLES)
        return phase, job.alias, pointer.live_table, pointer.standby_table, *counts

    swapped = [
        job
        for job, result in zip(jobs, publish_all(jobs))
        if result.outcome == "swapped"
    ]
    states = run_concurrently(spark, partial(get_alias_state, "published"), jobs)
    run_concurrently(spark, lambda job: roll_back(job.store, job.alias), swapped)
    states += run_concurrently(spark, partial(get_alias_state, "rolled_back"), jobs)
    ddl = ", ".join(f"{name} string" for name in ("phase", *POINTER_COLUMNS))
    return create_local_dataframe(
        spark, states, f"{ddl}, live_rows bigint, standby_rows bigint"
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes that publishing the latest snapshot would apply."""
    sandbox = ServingSandbox(spark, data_dir)
    live_df = sandbox.live_rows(ALIAS)
    in_queue = F.col("queue_name") == ALIAS
    latest_commit = (
        get_latest_commit_per_queue(sandbox.listing).filter(in_queue).dropna().first()
    )
    if latest_commit is None:
        return live_df.filter(F.lit(False)).withColumn("change_type", F.lit("update"))
    snapshot_df = sandbox.snapshot_rows.filter(
        in_queue & (F.col("snapshot_name") == latest_commit.snapshot_name)
    )
    incoming_df = FEATURE_LAYOUT.winners(snapshot_df.select(*live_df.columns))
    return diff_by_key(live_df, incoming_df, FEATURE_LAYOUT.keys)


def serving_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every lake record with the live features for its item and month."""
    df = load_lake(spark, data_dir).select(
        "row_id", "item_key", month_of_year("ended_at").alias("end_month")
    )
    return attach_features(
        df, ServingSandbox(spark, data_dir).live_rows(ALIAS), FEATURE_LAYOUT
    )
