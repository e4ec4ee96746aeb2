"""An isolated copy of the queues and serving store, restored from a data directory's exports."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakepub.runtime import run_concurrently
from lakepub.scratch import new_scratch_dir
from lakepub.serving import restore
from lakepub.serving.adopted import ExternalPointerStore
from lakepub.serving.loading import FEATURE_LAYOUT
from lakepub.serving.pointers import Pointer
from lakepub.serving.publishing import PublishJob
from lakepub.serving.stores import CatalogStore, FolderStore
from lakepub.sources.tables import read_table
from lakepub.storage.queue import SnapshotQueue


class ServingSandbox:
    """Reads the exports in a data directory and restores them into a new scratch directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.path = new_scratch_dir(spark, "rehearsal")

    @cached_property
    def snapshot_rows(self) -> DataFrame:
        """The rows of all queued snapshots."""
        return read_table(self.spark, self.data_dir, "snapshot_rows")

    @cached_property
    def listing(self) -> DataFrame:
        """The object listing of the queues."""
        return read_table(self.spark, self.data_dir, "queue_objects")

    @cached_property
    def serving_rows(self) -> DataFrame:
        """The rows of all serving tables."""
        return read_table(self.spark, self.data_dir, "serving_rows")

    @cached_property
    def pointers(self) -> dict[str, Pointer]:
        """The exported pointers, keyed by alias."""
        return restore.get_exported_pointers(
            read_table(self.spark, self.data_dir, "table_pointers")
        )

    @property
    def snapshot_schema(self) -> StructType:
        """The schema of a snapshot's data columns."""
        return self.snapshot_rows.drop("queue_name", "snapshot_name").schema

    def pointer(self, alias: str) -> Pointer:
        """Return an alias's exported pointer, or a default pointer if it has none."""
        return self.pointers.get(alias, Pointer(alias))

    def live_rows(self, alias: str) -> DataFrame:
        """Read an alias's live table directly from the export."""
        return restore.get_exported_table(
            self.serving_rows, self.pointer(alias).table("live")
        )

    def queues(self, names: Collection[str] | None = None) -> dict[str, SnapshotQueue]:
        """Restore the named queues, defaulting to all queues that have a commit."""
        path = f"{self.path}/queues"
        return restore.restore_queues(self.snapshot_rows, self.listing, path, names)

    def store(self, aliases: Iterable[str], namespace: str = "store") -> FolderStore:
        """Restore the given aliases and their tables."""
        pointers = [self.pointer(alias) for alias in aliases]
        return restore.restore_store(
            self.serving_rows, pointers, f"{self.path}/{namespace}"
        )

    def adopted_store(
        self, aliases: Collection[str], namespace: str = "store"
    ) -> ExternalPointerStore:
        """Restore the aliases' tables, along with a pointer table in the export's schema."""
        store = FolderStore(self.spark, f"{self.path}/{namespace}")
        pointer_table = f"pointers-{uuid.uuid4()}"
        pointers_df = read_table(self.spark, self.data_dir, "table_pointers")
        store.overwrite(
            pointer_table, pointers_df.filter(F.col("table_alias").isin(*aliases))
        )
        tables = {table for alias in aliases for table in self.pointer(alias).tables}
        return ExternalPointerStore(
            restore.restore_tables(store, self.serving_rows, tables), pointer_table
        )

    def publication(self, alias: str) -> PublishJob:
        """Restore an alias and the queue with the same name, and return their publish job."""
        queue, store = self._queue_beside(alias, lambda: self.store([alias]))
        return PublishJob(queue, store, alias, FEATURE_LAYOUT)

    def queue_and_table(
        self, queue: str, table: str
    ) -> tuple[SnapshotQueue, FolderStore]:
        """Restore a queue and a single-table store with no aliases."""
        return self._queue_beside(
            queue,
            lambda: restore.restore_tables(
                self.empty_store(), self.serving_rows, [table]
            ),
        )

    def empty_store(self) -> FolderStore:
        """Return a folder store under the scratch directory."""
        return FolderStore(self.spark, f"{self.path}/store")

    def catalog_store(self) -> CatalogStore:
        """Create a store in a new, empty Spark catalog namespace under the scratch directory."""
        namespace = self.path.rpartition("/")[2].replace("-", "_")
        return CatalogStore(self.spark, namespace).create_namespace(
            f"{self.path}/catalog"
        )

    def _queue_beside(
        self, queue_name: str, restore_store: Callable[[], FolderStore]
    ) -> tuple[SnapshotQueue, FolderStore]:
        tasks = [lambda: self.queues([queue_name])[queue_name], restore_store]
        queue, store = run_concurrently(self.spark, lambda task: task(), tasks)
        return queue, store
