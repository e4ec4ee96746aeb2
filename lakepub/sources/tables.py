"""Readers for the data directory used by built-in queries: one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakepub.sources.cohort import cleanse, select_cohort
from lakepub.sources.lake import read_lake


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory, inferring the schema from its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))


def lake_path(data_dir: str) -> str:
    """Return the path of the raw lake table in the data directory."""
    return table_path(data_dir, "lake_records")


def load_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw lake table from the data directory."""
    return read_lake(spark, lake_path(data_dir))


def load_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and cleanse the raw lake table, then select the standard cohort."""
    return select_cohort(cleanse(load_lake(spark, data_dir)))
