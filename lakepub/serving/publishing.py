"""Blue/green publishing: load the standby table, then promote it to live."""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from itertools import chain
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakepub.errors import InvalidJobError, NoCommittedSnapshotError
from lakepub.runtime import run_concurrently, create_local_dataframe, union_all
from lakepub.serving.loading import KeyLayout, conform_to_table, truncate_and_append
from lakepub.serving.pointers import ROLES, Pointer, Role
from lakepub.serving.stores import ServingStore
from lakepub.storage.queue import Commit, SnapshotQueue

log = logging.getLogger(__name__)

_REPORT_DDL = (
    "table_alias string, outcome string, snapshot_name string, live_table string, "
    "standby_table string"
)


@dataclass(frozen=True)
class PublishJob:
    """Publish configuration: source queue, target store and alias, and key layout."""

    queue: SnapshotQueue
    store: ServingStore
    alias: str
    layout: KeyLayout


@dataclass(frozen=True)
class PublishResult:
    """The outcome of a publish, with the resulting pointer and the candidate commit.

    ``rejected`` is a lazily evaluated DataFrame of the loaded snapshot's rows with null keys.
    """

    outcome: Literal["swapped", "in_place", "unchanged", "no_snapshot"]
    pointer: Pointer
    commit: Commit | None = None
    rejected: DataFrame | None = None


def create_alias(store: ServingStore, alias: str, schema: StructType) -> Pointer:
    """Set up the ``<alias>_a`` and ``<alias>_b`` tables unless the pointer already names a table.

    An alias previously loaded in place keeps its existing table as the live table.
    """
    pointer = store.pointer(alias)
    if (pointer.live_table, pointer.standby_table) != (None, None):
        return pointer
    live_table = alias if pointer.live_snapshot else f"{alias}_a"
    pointer = replace(pointer, live_table=live_table, standby_table=f"{alias}_b")
    for table in sorted(pointer.tables):
        if not store.has_table(table):
            store.truncate(table, schema)
    return store.save_pointer(pointer)


def read_alias(store: ServingStore, alias: str, role: Role = "live") -> DataFrame:
    """Read the table currently assigned to ``role`` for the alias."""
    return store.read(store.pointer(alias).table(role))


def publish(
    job: PublishJob, commit: Commit | None = None, force: bool = False
) -> PublishResult:
    """Load a snapshot (the latest by default) into the standby table and promote it to live.

    Only the pointer swap is visible to readers, so a failure leaves the old table live and the
    job is safe to retry. Unless ``force`` is set, a commit no newer than the last published one
    is skipped. A single-table alias is loaded in place, using an atomic overwrite if the store
    supports it.
    """
    store = job.store
    commit = commit or job.queue.newest()
    pointer = store.pointer(job.alias)
    if pointer.has_seen(commit) and not force:
        store.expose(pointer)
        return PublishResult("unchanged", pointer, commit)

    standby_table = pointer.table("standby")
    should_swap = len(pointer.tables) == 2
    snapshot_df = conform_to_table(
        store, standby_table, job.queue.read(commit), job.layout
    )
    if should_swap:
        pointer = store.save_pointer(
            replace(pointer, standby_loading=True, standby_snapshot=None)
        )
    if should_swap or not store.overwrites_atomically:
        truncate_and_append(store, standby_table, snapshot_df, job.layout)
    else:
        store.overwrite(
            standby_table, job.layout.in_key_order(job.layout.winners(snapshot_df))
        )
    pointer = store.save_pointer(pointer.after_loading(commit))
    log.info("%s now serves %s from %s", job.alias, commit.snapshot_name, standby_table)
    rejected_df = snapshot_df.filter(job.layout.lacks_key())
    return PublishResult(
        "swapped" if should_swap else "in_place", pointer, commit, rejected_df
    )


def commit_and_publish(
    df: DataFrame, job: PublishJob, run_time: datetime | None = None
) -> PublishResult:
    """Commit ``df`` to the job's queue and publish it, creating the alias's tables if needed.

    Missing key columns or a schema mismatch with the alias's tables raise before the commit.
    """
    conform_to_table(
        job.store, job.store.pointer(job.alias).table("standby"), df, job.layout
    )
    commit = job.queue.write(df, run_time or datetime.now(timezone.utc))
    create_alias(job.store, job.alias, df.schema)
    return publish(job, commit)


def publish_all(jobs: Sequence[PublishJob]) -> list[PublishResult]:
    """Publish aliases concurrently, using the same snapshot for aliases that share a queue.

    A queue without a commit is reported as 'no_snapshot'. Any other error is raised after all
    remaining aliases have been attempted.
    """
    if not jobs:
        return []
    ref_counts = Counter(
        (job.store, t) for job in jobs for t in job.store.pointer(job.alias).tables
    )
    shared_tables = sorted(
        table for (_, table), count in ref_counts.items() if count > 1
    )
    if shared_tables:
        raise InvalidJobError(
            f"several aliases would load or serve the tables {shared_tables}"
        )

    spark = jobs[0].store.spark
    jobs_by_queue = defaultdict(dict)
    for index, job in enumerate(jobs):
        jobs_by_queue[job.queue.folder.uri][index] = job
    results = run_concurrently(spark, _publish_from_one_queue, jobs_by_queue.values())
    return [result for _, result in sorted(chain.from_iterable(results))]


def _publish_from_one_queue(
    jobs: dict[int, PublishJob],
) -> list[tuple[int, PublishResult]]:
    queue = next(iter(jobs.values())).queue
    try:
        commit = queue.newest()
    except NoCommittedSnapshotError as error:
        log.warning("%s", error)
        results = [
            PublishResult("no_snapshot", j.store.pointer(j.alias))
            for j in jobs.values()
        ]
    else:
        results = run_concurrently(
            queue.spark, lambda job: publish(job, commit), jobs.values()
        )
    return list(zip(jobs, results, strict=True))


def build_publish_report(
    spark: SparkSession, jobs: Sequence[PublishJob], results: Sequence[PublishResult]
) -> DataFrame:
    """Summarize :func:`publish_all` per alias, with live, standby and rejected row counts."""
    outcomes = []
    labeled_dfs = [
        create_local_dataframe(spark, [], "table_alias string, counter string")
    ]
    for job, result in zip(jobs, results, strict=True):
        tables = {role: result.pointer.table(role) for role in ROLES}
        snapshot_name = result.commit.snapshot_name if result.commit else None
        outcomes.append((job.alias, result.outcome, snapshot_name, *tables.values()))
        dfs_by_counter = {
            f"{role}_rows": job.store.read(table)
            for role, table in tables.items()
            if job.store.has_table(table)
        }
        if result.rejected is not None:
            dfs_by_counter["rejected_rows"] = result.rejected
        labeled_dfs += [
            df.select(
                F.lit(job.alias).alias("table_alias"), F.lit(counter).alias("counter")
            )
            for counter, df in dfs_by_counter.items()
        ]
    count_cols = ["live_rows", "standby_rows", "rejected_rows"]
    counts_df = (
        union_all(labeled_dfs)
        .groupBy("table_alias")
        .agg(*(F.count_if(F.col("counter") == name).alias(name) for name in count_cols))
    )
    report_df = create_local_dataframe(spark, outcomes, _REPORT_DDL)
    return report_df.join(counts_df, "table_alias", "left").fillna(0, count_cols)


def roll_back(store: ServingStore, alias: str) -> bool:
    """Switch the alias back to its standby table without moving data. Return True on success.

    Skip the rollback and return False if the standby table is missing, empty or partially loaded.
    """
    pointer = store.pointer(alias)
    standby_table = pointer.table("standby")
    is_complete = pointer.names_two_tables and not pointer.standby_loading
    if (
        not is_complete
        or not store.has_table(standby_table)
        or store.read(standby_table).isEmpty()
    ):
        return False
    store.save_pointer(pointer.swapped())
    log.info("%s rolled back to %s", alias, standby_table)
    return True
