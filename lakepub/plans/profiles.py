"""Item profile features keyed by normalised text, following the main feature job's pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepub.functions.numbers import array_median, bits_to_decimal
from lakepub.functions.text import normalize_key
from lakepub.functions.values import presence_flags
from lakepub.operators.keyed import deduplicate_by_key


def profile_features(profiles_df: DataFrame) -> DataFrame:
    """Return the features of the most recently updated item for each ``ref_key``.

    Arrays are reduced before the shuffle. Bits are converted after it, on deduplicated rows only.
    """
    candidates_df = profiles_df.filter(F.col("external_ref") != "").select(
        normalize_key("external_ref").alias("ref_key"),
        "updated_at",
        "item_key",
        array_median("readings").alias("median_reading"),
        "flag_bits",
        presence_flags(profiles_df, ["price"])["has_price"].alias("has_price"),
    )
    return deduplicate_by_key(
        candidates_df, ["ref_key"], ["updated_at", "item_key"]
    ).select(
        "ref_key",
        "item_key",
        "median_reading",
        bits_to_decimal("flag_bits").alias("flags_value"),
        "has_price",
    )


def find_key_collisions(profiles_df: DataFrame) -> DataFrame:
    """Find normalised keys shared by multiple items. A keyed table would keep only one per key."""
    ref_stats_df = (
        profiles_df.filter(F.isnotnull("external_ref"))
        .groupBy("external_ref")
        .agg(
            F.count("*").alias("item_count"),
            F.min("item_key").alias("least_item"),
            F.max("item_key").alias("greatest_item"),
        )
    )
    return (
        ref_stats_df.groupBy(normalize_key("external_ref").alias("ref_key"))
        .agg(
            F.sum("item_count").alias("item_count"),
            F.count("*").alias("distinct_refs"),
            F.min("least_item").alias("least_item"),
            F.max("greatest_item").alias("greatest_item"),
        )
        .filter(F.col("item_count") > 1)
    )
