"""Helpers for running file streams and replaying a stored table as a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakepub.functions.times import utc_literal
from lakepub.operators.records import RecordSchema
from lakepub.runtime import estimate_input_bytes, session_settings
from lakepub.storage.paths import HadoopPath

_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONF = {
    _STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_MIN_BYTES_PER_PARTITION = 2 * 1024 * 1024


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: RecordSchema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``path`` using ``schema``."""
    # By default, Spark skips files more than a week older than the latest one.
    reader = spark.readStream.schema(schema.ddl).options(
        recursiveFileLookup="true", maxFileAge="36500d"
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from the checkpoint at ``checkpoint_path``.

    These jobs accept arbitrarily late data, so their state never expires. It is therefore stored
    in RocksDB rather than on the heap, unless the session already sets a state store provider.
    """
    settings = (
        dict(_ROCKSDB_STATE_CONF)
        if spark.conf.get(_STATE_PROVIDER_KEY, None) is None
        else {}
    )
    if partitions is not None:
        settings["spark.sql.shuffle.partitions"] = partitions
    with session_settings(spark, settings):
        return writer.option("checkpointLocation", checkpoint_path).start()


def run_until_caught_up(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    partitions: int | None = None,
) -> None:
    """Process all data that has arrived since the last run, then stop the query."""
    query = start_stream(
        spark, writer.trigger(availableNow=True), checkpoint_path, partitions
    )
    query.awaitTermination()


def replay_table(
    df: DataFrame,
    schema: RecordSchema,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    work_path: str,
    arrival: str = "landed_at",
    num_batches: int = 3,
) -> None:
    """Replay a stored table through a streaming job for a backfill or test run.

    Rows are delivered as files under ``work_path`` in ``num_batches`` roughly equal batches, in
    ``arrival`` order. The job stops after each batch and resumes from its checkpoint for the next.
    """
    spark = df.sparkSession
    work_dir = HadoopPath(df.sparkSession, work_path)
    # Unlike batch queries, stateful streams can't coalesce small partitions, so size them here.
    target_partitions = estimate_input_bytes(df) // _MIN_BYTES_PER_PARTITION + 1
    partitions = min(
        target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    landing_dir = work_dir / "landing"
    for batch_dir in _stage_replay_batches(
        df.select(*schema.types), work_dir / "staged", arrival, num_batches
    ):
        batch_dir.move_to(landing_dir / batch_dir.name)
        stream_df = read_file_stream(spark, landing_dir.uri, schema)
        run_until_caught_up(
            spark, build_writer(stream_df), (work_dir / "progress").uri, partitions
        )


def _stage_replay_batches(
    df: DataFrame, staging_dir: HadoopPath, arrival: str, num_batches: int
) -> list[HadoopPath]:
    """Write ``df`` to at most ``num_batches`` directories in arrival order, with nulls last."""
    quantiles = F.percentile_approx(
        arrival, [i / num_batches for i in range(num_batches)], 100
    )
    cutoffs = (df.agg(quantiles).first()[0] or [])[1:]
    batch_cases = (
        F.when(F.col(arrival) < utc_literal(cutoff), i)
        for i, cutoff in enumerate(cutoffs)
    )
    batched_df = df.withColumn(
        "_wave", F.coalesce(*batch_cases, F.lit(num_batches - 1))
    )
    batched_df.write.partitionBy("_wave").parquet(staging_dir.uri)
    batch_dirs = [
        path
        for i in range(num_batches)
        if (path := staging_dir / f"_wave={i}").exists()
    ]
    if not batch_dirs:
        # Stage one batch even for an empty table so that the job creates its output.
        batch_dirs = [staging_dir / "empty"]
        df.write.parquet(batch_dirs[0].uri)
    return batch_dirs
