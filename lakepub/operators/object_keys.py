"""Validation of object keys before they are used as file paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepub.functions.addresses import ancestor_folders, is_safe_key


def with_folder_flag(df: DataFrame, key_col: str) -> DataFrame:
    """Add ``is_folder``, true where a key is a folder prefix of another. Expects distinct keys."""
    folders_df = df.select(
        F.explode(ancestor_folders(key_col)).alias("_folder")
    ).distinct()
    return df.join(
        folders_df, F.concat(key_col, F.lit("/")) == F.col("_folder"), "left"
    ).select(*df.columns, F.isnotnull("_folder").alias("is_folder"))


def filter_storable_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Keep rows whose key is safe and not a folder prefix of another. Expects distinct keys."""
    flagged_df = with_folder_flag(df, key_col)
    return flagged_df.filter(is_safe_key(key_col) & ~F.col("is_folder")).drop(
        "is_folder"
    )
