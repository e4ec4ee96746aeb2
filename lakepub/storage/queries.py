"""Built-in queries that run storage jobs on a data directory, writing to new scratch paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepub.functions.json_text import UNLIMITED_JSON_OPTIONS
from lakepub.scratch import new_scratch_dir
from lakepub.sources.tables import load_lake, read_table
from lakepub.storage.commits import commits, with_recency_rank
from lakepub.storage.expiry import plan_expiry
from lakepub.storage.json_lines import write_json_lines


def committed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the committed snapshots in the bucket listing, ranked latest first per queue."""
    return with_recency_rank(commits(read_table(spark, data_dir, "bucket_objects")))


def plan_snapshot_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an expiry plan that retains each queue's three latest snapshots."""
    plan_df = plan_expiry(read_table(spark, data_dir, "bucket_objects"), keep=3)
    path = new_scratch_dir(spark, "delete-list")
    plan_df.write.parquet(path)
    return spark.read.schema(plan_df.schema).parquet(path)


def rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the lake as JSON Lines and return each line with selected fields parsed from it."""
    path = new_scratch_dir(spark, "json-export")
    write_json_lines(load_lake(spark, data_dir), path)
    json_fields = F.col("members")
    return (
        spark.read.text(path)
        .withColumn(
            "members",
            F.from_json("value", "map<string, string>", UNLIMITED_JSON_OPTIONS),
        )
        .select(
            json_fields["row_id"].cast("bigint").alias("row_id"),
            json_fields["payload"].alias("payload"),
            json_fields["started_at"].alias("started_text"),
            json_fields["ended_at"].alias("ended_text"),
            F.size(json_fields).alias("member_count"),
            F.col("value").alias("json_text"),
        )
    )
