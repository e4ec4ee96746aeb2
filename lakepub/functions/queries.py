"""Predefined queries that apply the column functions to the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakepub.functions import numbers, text, times, values
from lakepub.sources.cohort import DEFAULT_COHORT_RULES
from lakepub.sources.tables import load_lake, read_table


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each item's external identifier to a safe key and flag whether it was hashed."""
    return read_table(spark, data_dir, "item_profiles").select(
        "item_key",
        text.normalize_key("external_ref").alias("ref_key"),
        text.needs_hashing("external_ref").alias("was_hashed"),
    )


def decode_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each item's raw note, flagging notes that aren't valid UTF-8."""
    note = text.decode_utf8("raw_note")
    return read_table(spark, data_dir, "item_profiles").select(
        "item_key", note["is_valid"].alias("is_valid"), note["text"].alias("note_text")
    )


def presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a presence flag for every non-key column of each item profile."""
    profiles_df = read_table(spark, data_dir, "item_profiles")
    flags = values.presence_flags(profiles_df, profiles_df.drop("item_key").columns)
    return profiles_df.withColumns(flags).select("item_key", *flags)


def presence_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return presence flags for each lake record's measure, kind and tags."""
    lake_df = load_lake(spark, data_dir)
    flags = values.presence_flags(lake_df, ["measure", "kind", "tags"])
    return lake_df.withColumns(flags).select("row_id", *flags)


def array_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median of each item's readings."""
    median = numbers.array_median("readings").alias("median_reading")
    return read_table(spark, data_dir, "item_profiles").select("item_key", median)


def bits_to_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each item's flags from a binary string to a decimal string."""
    value = numbers.bits_to_decimal("flag_bits").alias("flags_value")
    return read_table(spark, data_dir, "item_profiles").select("item_key", value)


def duration_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lake record's signed duration in hours, or 0 if either timestamp is null."""
    hours = times.duration_hours("started_at", "ended_at").alias("duration_hours")
    return load_lake(spark, data_dir).select("row_id", hours)


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lake record's UTC start and end hours, with 0 for a null timestamp."""
    return load_lake(spark, data_dir).select(
        "row_id",
        times.hour_of_day("started_at").alias("start_hour"),
        times.hour_of_day("ended_at").alias("end_hour"),
    )


def month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lake record's end month, with 0 for a null timestamp."""
    month = times.month_of_year("ended_at").alias("end_month")
    return load_lake(spark, data_dir).select("row_id", month)


def fill_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lake record's measure and kind, filling nulls with 0 and 'none' respectively."""
    return load_lake(spark, data_dir).select(
        "row_id",
        values.fill_default("measure", 0.0).alias("measure"),
        values.fill_default("kind", "none").alias("kind"),
    )


def label_by_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each lake record's kind to its kind group under the default cohort rules."""
    label = values.label_by_membership("kind", DEFAULT_COHORT_RULES.kind_groups).alias(
        "kind_group"
    )
    return load_lake(spark, data_dir).select("row_id", "kind", label)
