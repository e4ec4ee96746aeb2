"""Load rows into a keyed serving table. All validation runs before the table is modified."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakepub.errors import InvalidJobError, NullKeyError, SchemaMismatchError
from lakepub.functions.values import any_of
from lakepub.operators.filters import filter_not_null
from lakepub.operators.keyed import deduplicate_by_key
from lakepub.operators.ordering import order_by_keys
from lakepub.operators.records import require_columns, require_types
from lakepub.serving.stores import ServingStore
from lakepub.storage.queue import Commit, SnapshotQueue


@dataclass(frozen=True)
class KeyLayout:
    """Key columns, deduplication precedence and sort behavior for a serving table.

    For duplicate keys, the row with the highest ``precedence`` values is kept. Without keys, rows
    are loaded as is. ``global_order=False`` sorts only within partitions, which avoids a shuffle
    when the store hashes its keys anyway.
    """

    keys: Sequence[str]
    precedence: Sequence[str] = ()
    global_order: bool = True

    def lacks_key(self) -> Column:
        """Return a predicate matching rows that cannot be stored because a key column is null."""
        return any_of(map(F.isnull, self.keys))

    def winners(self, rows: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
        """Drop rows with null keys and deduplicate by key within each ``group_cols`` group."""
        if not self.keys:
            return rows
        valid_df = filter_not_null(rows, self.keys)
        return deduplicate_by_key(valid_df, [*group_cols, *self.keys], self.precedence)

    def in_key_order(self, rows: DataFrame) -> DataFrame:
        """Sort rows by key for writing, either globally or within partitions."""
        if self.global_order or not self.keys:
            return order_by_keys(rows, self.keys)
        return rows.sortWithinPartitions(*self.keys)


FEATURE_LAYOUT = KeyLayout(
    keys=("item_key", "end_month"),
    precedence=("prior_count", "duration_hours", "running_min", "has_kind"),
)


def conform_to_table(
    store: ServingStore, table: str, rows: DataFrame, layout: KeyLayout
) -> DataFrame:
    """Conform ``rows`` to the table's column order and types.

    Raises :class:`SchemaMismatchError` if the schemas are incompatible.
    """
    error_context = f"rows for table {table}"
    require_columns(rows, [*layout.keys, *layout.precedence], error_context)
    if not store.has_table(table):
        return rows
    target_types = dict(store.read(table).dtypes)
    extra_cols = [name for name in rows.columns if name not in target_types]
    if extra_cols:
        raise SchemaMismatchError(
            f"{error_context}: the table has no columns {extra_cols}"
        )
    return require_types(rows, target_types, error_context).select(*target_types)


def truncate_and_append(
    store: ServingStore, table: str, rows: DataFrame, layout: KeyLayout
) -> None:
    """Truncate the table, then append deduplicated rows in key order, dropping null keys."""
    rows = conform_to_table(store, table, rows, layout)
    sorted_df = layout.in_key_order(layout.winners(rows))
    store.truncate(table, rows.schema)
    store.append(table, sorted_df)


def overwrite_table(
    store: ServingStore, table: str, rows: DataFrame, layout: KeyLayout
) -> None:
    """Overwrite the table in a single write, raising :class:`NullKeyError` on null keys.

    Key columns are checked first so that deduplication can be skipped when keys are unique.
    """
    rows = conform_to_table(store, table, rows, layout)
    has_null_key, max_rows_per_key = (
        rows.groupBy(*layout.keys)
        .agg(F.count("*").alias("_rows"))
        .agg(F.bool_or(layout.lacks_key()), F.max("_rows"))
        .first()
    )
    if has_null_key:
        raise NullKeyError(f"rows for table {table} have nulls in {list(layout.keys)}")
    store.overwrite(
        table,
        layout.in_key_order(rows if max_rows_per_key == 1 else layout.winners(rows)),
    )


def upsert_table(
    store: ServingStore, table: str, rows: DataFrame, layout: KeyLayout
) -> None:
    """Deduplicate and upsert ``rows`` by key. No existing rows are lost on failure."""
    if not layout.keys:
        raise InvalidJobError(f"an upsert into {table} needs key columns")
    updates_df = layout.winners(conform_to_table(store, table, rows, layout))
    if store.appends_are_upserts:
        store.append(table, layout.in_key_order(updates_df))
    elif not store.has_table(table):
        store.overwrite(table, layout.in_key_order(updates_df))
    else:
        unchanged_df = store.read(table).join(
            updates_df, list(layout.keys), "left_anti"
        )
        store.overwrite(
            table, layout.in_key_order(updates_df.unionByName(unchanged_df))
        )


def load_newest_snapshot(
    store: ServingStore, table: str, queue: SnapshotQueue, layout: KeyLayout
) -> Commit:
    """Reload the table in place from the queue's latest committed snapshot."""
    commit = queue.newest()
    truncate_and_append(store, table, queue.read(commit), layout)
    return commit
