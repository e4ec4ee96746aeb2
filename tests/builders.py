"""Shared test helpers for building records, inspecting query plans and injecting failures."""

from __future__ import annotations

import io
from contextlib import redirect_stdout
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepub.runtime import create_local_dataframe
from lakepub.sources.lake import LAKE_SCHEMA

INJECTED_ERROR_MESSAGE = "broken on purpose"

_VALID_RECORD = dict.fromkeys(LAKE_SCHEMA.types) | {
    "row_id": 1,
    "entity_id": 1,
    "item_key": 1,
    "kind": "view",
    "score_text": "pinned",
    "tier": "A",
    "deleted": 0,
    "tags": [],
}


def make_lake_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one lake record per dict by overriding fields of a record that passes every rule."""
    rows = [(_VALID_RECORD | override).values() for override in overrides]
    return create_local_dataframe(spark, rows, LAKE_SCHEMA.ddl)


def write_lake(spark: SparkSession, path: Path, *overrides: dict) -> str:
    """Append :func:`make_lake_df` records to a Parquet directory as a single file."""
    make_lake_df(spark, *overrides).coalesce(1).write.mode("append").parquet(str(path))
    return str(path)


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema whose tasks fail with ``INJECTED_ERROR_MESSAGE``."""
    return df.filter(F.assert_true(F.rand() < 0, INJECTED_ERROR_MESSAGE).isNull())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
