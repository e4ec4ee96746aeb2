"""Operators for sorting a table by key and preserving the sort order on disk."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakepub.operators.lookup import lookup_join
from lakepub.runtime import run_concurrently
from lakepub.scratch import materialize
from lakepub.storage.paths import COMMIT_MARKER, NO_COMMIT_MARKER_OPTIONS, HadoopPath

# Spark part file names: task number, job ID, file number within the task, and extension.
_PART_FILE_PATTERN = r"^part-(\d+)-(.*)[-.]c(\d+)(\..*)$"


def order_by_keys(df: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Sort globally, ascending with nulls first. An empty list of keys skips the sort.

    Ties are broken by source partition ID, which lets range partitioning spread even a heavily
    skewed key across many tasks.
    """
    if not sort_keys:
        return df
    tagged_df = df.withColumn("_source", F.spark_partition_id())
    return tagged_df.orderBy(*sort_keys, "_source").drop("_source")


def write_in_key_order(df: DataFrame, sort_keys: Sequence[str], path: str) -> None:
    """Write a new Parquet directory that is globally sorted when read in file name order."""
    output_dir = HadoopPath(df.sparkSession, path)
    order_by_keys(df, sort_keys).write.options(**NO_COMMIT_MARKER_OPTIONS).parquet(path)
    renames = zero_pad_file_names([file.name for file in output_dir.children()]).items()
    run_concurrently(
        df.sparkSession,
        lambda rename: (output_dir / rename[0]).move_to(output_dir / rename[1]),
        renames,
    )
    (output_dir / COMMIT_MARKER).touch()


def zero_pad_file_names(names: Sequence[str]) -> dict[str, str]:
    """Map old to new names for part files whose numbers need zero-padding to a common width.

    Spark pads task and file numbers to five and three digits, so 'c1000' would sort before 'c101'.
    """
    part_files = [
        match for name in names if (match := re.match(_PART_FILE_PATTERN, name))
    ]
    task_digits, file_digits = (
        max((len(file[n]) for file in part_files), default=0) for n in (1, 3)
    )
    return {
        file[
            0
        ]: f"part-{task_id.zfill(task_digits)}-{job_id}-c{file_number.zfill(file_digits)}{extension}"
        for file, (task_id, job_id, file_number, extension) in zip(
            part_files, map(re.Match.groups, part_files)
        )
        if (len(task_id), len(file_number)) != (task_digits, file_digits)
    }


def read_with_row_numbers(spark: SparkSession, path: str, output_col: str) -> DataFrame:
    """Read a Parquet directory and add 1-based row numbers in write order.

    A row's number is its position in its file plus the row count of all earlier files. These
    offsets form a lookup table with one row per file, so the data is not shuffled unless that
    table is too large to broadcast.
    """
    df = spark.read.parquet(path)
    indexed_df = df.withColumns(
        {"_file": F.col("_metadata.file_name"), "_index": F.col("_metadata.row_index")}
    )
    sort_keys = (
        F.regexp_extract("_file", _PART_FILE_PATTERN, n).try_cast("bigint")
        for n in (1, 3)
    )
    offset = F.sum("count").over(Window.orderBy(*sort_keys, "_file")) - F.col("count")
    offsets_df = materialize(
        indexed_df.groupBy("_file").count().select("_file", offset.alias("_before"))
    )
    row_number = F.col("_before") + F.col("_index") + 1
    return lookup_join(indexed_df, offsets_df, ["_file"], "inner").select(
        row_number.alias(output_col), *df.columns
    )
