"""Schema and readers for the raw lake."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepub.functions.times import utc_literal
from lakepub.operators.records import RecordSchema, conform, require_types

# Each row is one delivery of an activity record. All columns are nullable and IDs are not unique.
LAKE_SCHEMA = RecordSchema(
    {
        "row_id": "bigint",
        "entity_id": "bigint",
        "item_key": "bigint",
        "measure": "double",
        "payload": "string",
        "kind": "string",
        "score_text": "string",
        "tier": "string",
        "deleted": "int",
        "tags": "array<string>",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "landed_at": "timestamp_ntz",
    }
)


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset of lake records, raising on missing columns or type mismatches."""
    return require_types(spark.read.parquet(path), LAKE_SCHEMA.types, f"lake {path}")


def read_mixed_schema_lake(
    spark: SparkSession, path: str, schema: RecordSchema
) -> DataFrame:
    """Read all Parquet files under ``path``, conforming their differing schemas to ``schema``.

    Spark resolves each file's columns by name and widens numeric types during the scan, so no
    separate pass over the file footers is needed. Partition discovery is disabled.
    """
    reader = spark.read.schema(schema.ddl).option("recursiveFileLookup", "true")
    return conform(reader.parquet(path), schema)


def arrived_between(start: datetime | None, end: datetime | None) -> Column:
    """Build a predicate for ``landed_at`` in ``[start, end)``, where ``None`` means unbounded.

    Null timestamps are treated as the latest, so consecutive intervals match each row exactly once.
    """
    ts = F.col("landed_at")
    start_filter = F.lit(True) if start is None else ts >= utc_literal(start)
    return (
        start_filter | ts.isNull()
        if end is None
        else start_filter & (ts < utc_literal(end))
    )
