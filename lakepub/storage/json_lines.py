"""Export a DataFrame as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakepub.functions.json_text import row_to_json


def write_json_lines(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write ``df`` to a new directory as UTF-8 JSON Lines files, one JSON object per row."""
    df.select(row_to_json(df.schema)).write.text(path, compression=compression)
