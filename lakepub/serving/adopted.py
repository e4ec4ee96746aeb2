"""Publishing through an existing pointer table used by external consumers."""

from __future__ import annotations

import json
import threading
import zlib
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakepub.errors import ConcurrentUpdateError
from lakepub.operators.records import require_columns
from lakepub.runtime import create_local_dataframe
from lakepub.serving.loading import KeyLayout, upsert_table
from lakepub.serving.pointers import Pointer
from lakepub.serving.stores import ServingStore

POINTER_COLUMNS = ("table_alias", "live_table", "standby_table")


class ExternalPointerStore(ServingStore):
    """Store wrapper that keeps pointers in an existing three-column table of the wrapped store.

    ``columns`` names the alias, live table and standby table columns; no others are added. The
    pointer table is the source of truth for what is live and is never cached. A row is written
    only when its names change. Without metadata columns, the store cannot detect previously
    published snapshots or interrupted loads: every publish loads and swaps, and a rollback
    assumes the standby table is complete.
    """

    def __init__(
        self,
        store: ServingStore,
        pointer_table: str,
        columns: Sequence[str] = POINTER_COLUMNS,
    ):
        super().__init__(store.spark)
        self.tables = store
        self.pointer_table = pointer_table
        self.columns = list(columns)
        self.appends_are_upserts = store.appends_are_upserts
        self.overwrites_atomically = store.overwrites_atomically
        # Serialize writes because concurrently published aliases rewrite the same pointer table.
        self._writing = threading.Lock()

    def has_table(self, table: str) -> bool:
        return self.tables.has_table(table)

    def read(self, table: str) -> DataFrame:
        return self.tables.read(table)

    def truncate(self, table: str, schema: StructType) -> None:
        self.tables.truncate(table, schema)

    def append(self, table: str, df: DataFrame) -> None:
        self.tables.append(table, df)

    def overwrite(self, table: str, df: DataFrame) -> None:
        self.tables.overwrite(table, df)

    def pointer(self, alias: str) -> Pointer:
        pointers_df = self.read(self.pointer_table)
        require_columns(
            pointers_df, self.columns, f"the pointer table {self.pointer_table}"
        )
        row = (
            pointers_df.select(*self.columns)
            .filter(F.col(self.columns[0]) == alias)
            .first()
        )
        return _with_checksum_version(Pointer(*row) if row else Pointer(alias))

    def save_pointer(self, pointer: Pointer) -> Pointer:
        updated_pointer = _with_checksum_version(pointer)
        if updated_pointer.version != pointer.version:
            with self._writing:
                if self.pointer(pointer.table_alias).version != pointer.version:
                    raise ConcurrentUpdateError(
                        f"another job has changed {pointer.table_alias}"
                    )
                self._write_pointer(updated_pointer)
        return updated_pointer

    def _write_pointer(self, pointer: Pointer) -> None:
        pointer_df = create_local_dataframe(
            self.spark,
            [_pointer_names(pointer)],
            "alias string, live string, standby string",
        )
        layout = KeyLayout(self.columns[:1], global_order=False)
        upsert_table(
            self.tables, self.pointer_table, pointer_df.toDF(*self.columns), layout
        )


def _pointer_names(pointer: Pointer) -> tuple:
    return pointer.table_alias, pointer.live_table, pointer.standby_table


def _with_checksum_version(pointer: Pointer) -> Pointer:
    """Derive the version from a checksum of the names, since the table has no version column."""
    return replace(
        pointer, version=zlib.crc32(json.dumps(_pointer_names(pointer)).encode())
    )
