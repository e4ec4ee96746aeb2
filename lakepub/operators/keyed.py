"""Operators for deduplicating and comparing tables by key."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark cannot order these types, so columns that contain one are compared as JSON strings.
_UNORDERED_TYPE = re.compile(r"\bmap<|\bvariant\b(?!:)")


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Keep one row per key: the greatest by ``order_cols``, with other columns as tiebreakers.

    Nulls sort lowest and NaN highest, so the result never depends on input order.
    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    ``count_as`` names an optional column with each key's row count before deduplication.
    """
    compare_cols = [
        name for name in dict.fromkeys([*order_cols, *df.columns]) if name not in keys
    ]
    dtypes = dict(df.dtypes)
    value_struct = F.struct(*compare_cols)
    json_cols = [name for name in compare_cols if _UNORDERED_TYPE.search(dtypes[name])]
    if json_cols:
        sort_keys = (
            F.to_json(F.struct(name)) if name in json_cols else name
            for name in compare_cols
        )
        max_row = F.max_by(value_struct, F.struct(*sort_keys))
    else:
        max_row = F.max(value_struct)
    deduplicated_df = df.groupBy(*keys).agg(
        max_row.alias("_winner"), F.count("*").alias("_rows")
    )
    output_cols = [name if name in keys else f"_winner.`{name}`" for name in df.columns]
    count_cols = [F.col("_rows").alias(count_as)] if count_as else []
    return deduplicated_df.select(*output_cols, *count_cols)


def classify_upsert_keys(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each key's ``origin`` after upserting ``source_df``: 'inserted', 'replaced' or 'kept'."""
    all_keys_df = target_df.select(*keys, F.lit(False).alias("_is_new")).union(
        source_df.select(*keys, F.lit(True))
    )
    origin = (
        F.when(F.bool_and("_is_new"), "inserted")
        .when(F.bool_or("_is_new"), "replaced")
        .otherwise("kept")
    )
    return all_keys_df.groupBy(*keys).agg(origin.alias("origin"))


def diff_by_key(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changes needed to make ``target_df`` match ``source_df``.

    Both inputs must have unique, non-null keys. The added ``change_type`` column is 'insert',
    'update' or 'delete'. Non-key columns are null for deletes.
    """
    value_struct = F.struct(*(name for name in target_df.columns if name not in keys))
    old_df = target_df.select(*keys, value_struct.alias("_old"))
    new_df = source_df.select(*keys, value_struct.alias("_new"))
    change_type = (
        F.when(F.isnull("_old"), "insert")
        .when(F.isnull("_new"), "delete")
        .otherwise("update")
    )
    return (
        old_df.join(new_df, list(keys), "full")
        .filter(~F.equal_null("_old", "_new"))
        .select(*keys, "_new.*", change_type.alias("change_type"))
    )
