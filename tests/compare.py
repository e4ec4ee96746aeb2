"""Helpers for comparing Spark results with expected rows or DuckDB output, ignoring row order."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# Summation order differs between engines, so only these means are compared approximately.
MEAN_COLUMNS = {"live_mean", "standby_mean", "mean_hours", "mean_measure"}


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def to_comparable(value: object) -> object:
    """Convert a value to a hashable form in which NaN equals NaN."""
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, dict):
        return tuple(map(to_comparable, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(to_comparable, value))
    return bytes(value) if isinstance(value, bytearray) else value


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows with the same counts, in any order."""
    actual_counts, expected_counts = (
        Counter(
            map(to_comparable, rows.collect() if isinstance(rows, DataFrame) else rows)
        )
        for rows in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected, such as {extra[:3]}; "
            f"{len(missing)} missing, such as {missing[:3]}"
        )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns, primitive types and rows as ``sql`` in DuckDB."""
    actual = df.toArrow()
    expected = run_duckdb_query(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert _get_primitive_types(actual) == _get_primitive_types(expected)
    assert_rows_equal(_rows(actual), _rows(expected))


def _get_primitive_types(table: pa.Table) -> dict[str, pa.DataType]:
    return {
        field.name: field.type
        for field in table.schema
        if pa.types.is_primitive(field.type)
    }


def _rows(table: pa.Table) -> Iterable[tuple]:
    columns = table.to_pydict()
    for name in MEAN_COLUMNS & set(columns):
        columns[name] = [
            None if mean is None else f"{mean:.9g}" for mean in columns[name]
        ]
    return zip(*columns.values())
