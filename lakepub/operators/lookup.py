"""Skew-tolerant join of a large DataFrame to a lookup table with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from lakepub.operators.skew import SLICE_COUNT, find_hot_keys, null_safe_join
from lakepub.runtime import fits_broadcast

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: JoinType = "left",
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``join_keys`` using null-safe equality.

    Small lookup tables rely on Spark's automatic size-based broadcast. Otherwise each hot key is
    salted across several tasks, and only that key's lookup rows are replicated to them.
    """
    hot_keys_df = None if fits_broadcast(lookup_df) else find_hot_keys(df, join_keys)
    if hot_keys_df is None:
        return null_safe_join(df, lookup_df, join_keys, how)

    num_salts = F.coalesce(SLICE_COUNT, F.lit(1))
    # The partition ID spreads exact duplicates and, unlike a random salt, is stable on task retry.
    hash_cols = [
        f.name for f in df.schema if isinstance(f.dataType, NumericType | StringType)
    ]
    row_salt = F.pmod(F.hash(F.spark_partition_id(), *hash_cols), num_salts)
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = null_safe_join(
            input_df, F.broadcast(hot_keys_df), join_keys, "left"
        )
        return joined_df.select(*input_df.columns, salt.alias("_salt"))

    left_df = add_salt(df, row_salt)
    right_df = add_salt(lookup_df, exploded_salts)
    return null_safe_join(left_df, right_df, [*join_keys, "_salt"], how).drop("_salt")
