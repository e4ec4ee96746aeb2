"""File and network I/O inside Spark tasks, where the Hadoop FileSystem API is unavailable."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakepub.runtime import estimate_input_bytes, get_parallelism

CHUNK_BYTES = 512 * 1024

# Input rows are small but slow to process, so use much smaller partitions than Spark's default.
_WORK_BYTES_PER_TASK = 256 * 1024


def map_partitions(
    df: DataFrame,
    partition_column: str,
    partition_fn: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema_ddl: str,
    rows_per_batch: int = 4096,
) -> DataFrame:
    """Repartition by a column of distinct values and apply ``partition_fn`` to each partition.

    ``partition_fn`` maps an iterator of tuples to tuples matching ``schema_ddl``. Input and output
    are transferred in Arrow batches. It must be idempotent, since it may be rerun on the same rows.
    """
    spark = df.sparkSession
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        results = iter(partition_fn(rows))
        while chunk := list(islice(results, rows_per_batch)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    num_partitions = min(
        estimate_input_bytes(df) // _WORK_BYTES_PER_TASK, get_parallelism(spark)
    )
    num_partitions = max(num_partitions, spark.sparkContext.defaultParallelism)
    # Hash the column to force a shuffle, which Spark would skip if the rows were just grouped by it.
    return df.repartition(num_partitions, F.xxhash64(partition_column)).mapInArrow(
        process_batches, schema
    )


def open_root(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a ``pyarrow`` file system and base path. Paths with no scheme are local."""
    root = re.sub(r"^file:(//)?", "", root.rstrip("/"))
    if not re.match(r"\w+:/", root):
        return fs.LocalFileSystem(), os.path.abspath(root)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", root))


def read_chunks(filesystem: fs.FileSystem, path: str) -> Iterator[bytes]:
    """Yield a file's contents in chunks of up to ``CHUNK_BYTES``."""
    with filesystem.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(CHUNK_BYTES):
            yield chunk


def write_file_atomic(
    filesystem: fs.FileSystem, path: str, chunks: Iterable[bytes]
) -> None:
    """Write to a temporary file and rename it, so that readers never see a partial write."""
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    stream = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            for chunk in chunks:
                stream.write(chunk)
        filesystem.move(temp_path, path)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
