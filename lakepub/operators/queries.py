"""Predefined queries that apply the operators to the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepub.functions.times import duration_hours, elapsed_seconds
from lakepub.operators import filters, running
from lakepub.operators.ordering import read_with_row_numbers, write_in_key_order
from lakepub.operators.records import RecordSchema, conform
from lakepub.scratch import new_scratch_dir
from lakepub.sources.cache import get_latest_deliveries
from lakepub.sources.cohort import DEFAULT_COHORT_RULES
from lakepub.sources.tables import load_lake, read_table

PRICED_ITEM = RecordSchema(
    types={
        "item_key": "bigint",
        "external_ref": "string",
        "price": "double",
        "pack_size": "bigint",
        "mass": "double",
        "is_active": "boolean",
        "readings": "array<double>",
        "currency": "string",
    },
    defaults={
        "item_key": 0,
        "external_ref": "unknown",
        "price": -1,
        "pack_size": 1,
        "mass": -1,
        "is_active": True,
        "readings": [],
        "currency": "XTS",
    },
)


def exclude_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lake records that are known not to have the blocked tag."""
    records_df = load_lake(spark, data_dir).select("row_id", "tags")
    return filters.exclude_tagged(records_df, "tags", DEFAULT_COHORT_RULES.blocked_tag)


def exclude_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lake records that are not soft-deleted."""
    return filters.exclude_deleted(
        load_lake(spark, data_dir).select("row_id", "deleted"), "deleted"
    )


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lake records in the allowed tiers."""
    records_df = load_lake(spark, data_dir).select("row_id", "tier")
    return filters.filter_in(records_df, "tier", DEFAULT_COHORT_RULES.tiers)


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lake records with a non-null ``row_id``."""
    records_df = load_lake(spark, data_dir).select("row_id", "entity_id")
    return filters.filter_not_null(records_df, ["row_id"])


def filter_tag_or_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lake records that are pinned, or that score above 100 and are not errors."""
    predicate = filters.is_tagged_or_above(
        "score_text", "pinned", 100.0, F.col("kind") != "error"
    )
    return (
        load_lake(spark, data_dir)
        .filter(predicate)
        .select("row_id", "kind", "score_text")
    )


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lake records with added duration and ingestion delay columns."""
    return load_lake(spark, data_dir).withColumns(
        {
            "duration_hours": duration_hours("started_at", "ended_at"),
            "delay_seconds": elapsed_seconds("ended_at", "landed_at"),
        }
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lake records without their two large columns, which are pruned from the scan."""
    return load_lake(spark, data_dir).drop("payload", "tags")


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and reorder the key and measure columns of the lake records."""
    return load_lake(spark, data_dir).select(
        "item_key", "entity_id", "row_id", "measure"
    )


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform item profiles to the ``PRICED_ITEM`` schema."""
    return conform(read_table(spark, data_dir, "item_profiles"), PRICED_ITEM)


def collapse_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lake records, keeping the latest delivery and adding a delivery count."""
    return get_latest_deliveries(load_lake(spark, data_dir), count_as="deliveries")


def prior_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each lake record, count its entity's preceding non-null item keys in start time order."""
    order_cols = ["started_at", "row_id", "item_key"]
    records_df = load_lake(spark, data_dir).select("entity_id", *order_cols)
    aggregates = {"prior_count": running.prior_count("item_key")}
    return running.with_running_aggregates(
        records_df, ["entity_id"], order_cols, aggregates
    )


def running_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running minimum of ``measure`` per entity, in start time order."""
    order_cols = ["started_at", "row_id", "measure"]
    records_df = load_lake(spark, data_dir).select("entity_id", *order_cols)
    aggregates = {"running_min": running.running_min("measure")}
    return running.with_running_aggregates(
        records_df, ["entity_id"], order_cols, aggregates
    )


def order_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lake's keys as globally sorted files and read them back with row numbers."""
    sort_keys = ["entity_id", "item_key", "row_id"]
    path = new_scratch_dir(spark, "sorted")
    write_in_key_order(load_lake(spark, data_dir).select(*sort_keys), sort_keys, path)
    return read_with_row_numbers(spark, path, "sort_position")
