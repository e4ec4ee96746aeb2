"""Download a table of URLs to files in shared storage."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepub.fetch.calls import OK, fetch_with_cache, status_code
from lakepub.fetch.replies import HttpClient
from lakepub.functions.addresses import is_safe_key, is_traversal_safe
from lakepub.functions.values import fill_default
from lakepub.operators.lookup import lookup_join
from lakepub.operators.object_keys import with_folder_flag
from lakepub.scratch import materialize
from lakepub.storage.paths import HadoopPath
from lakepub.storage.tasks import (
    map_partitions,
    open_root,
    read_chunks,
    write_file_atomic,
)

REJECTED_STATUS = 0

# Soft 404s: response bodies that mean "not found" despite status 200.
NOT_FOUND_BODIES = (b"null", b'{"detail":"Not Found"}')

_SPOOL_SCHEMA = pa.schema(
    {"body_file": pa.string(), "file_bytes": pa.int64(), "file_md5": pa.string()}
)


def get_spool_path(work_dir: str) -> str:
    """Return the directory where a job spools response bodies."""
    return f"{work_dir}/spool"


def fetch_file_responses(
    requests: DataFrame, client: HttpClient, work_dir: str
) -> DataFrame:
    """Fetch and cache each URL's response, with ``body_file``, ``file_bytes`` and ``file_md5``.

    The task that receives a body spools and hashes it, so bodies are never shuffled or stored in
    a table. All three columns are null for a failed request, an empty body or a soft 404.
    """
    has_content = F.isnotnull("body_file") | ~F.col("body").isin(b"", *NOT_FOUND_BODIES)
    has_file = fill_default((status_code() == OK) & has_content, False)
    spool = HadoopPath(requests.sparkSession, get_spool_path(work_dir)).qualified_uri

    def fetch_urls(urls: DataFrame) -> DataFrame:
        body_columns = {
            name: F.when(has_file, F.col(name)) for name in ("body", "body_file")
        }
        responses = client.get(urls, spool=spool).withColumns(body_columns)
        metadata_ddl = responses.drop(*body_columns).schema.toNullable().toDDL()
        ddl = f"{metadata_ddl}, body_file string, file_bytes bigint, file_md5 string"
        return responses.mapInArrow(partial(_spool_bodies, spool), ddl)

    return fetch_with_cache(requests, fetch_urls, f"{work_dir}/replies")


def fetch_files(
    requests: DataFrame, client: HttpClient, root: str, work_dir: str
) -> DataFrame:
    """Download each request's ``url`` to its ``destination``, a relative path under ``root``.

    Adds ``status_code``, ``downloaded``, and the ``file_bytes`` and ``file_md5`` of any file at
    the destination afterwards. Destinations that escape the root or are a parent directory of
    another destination are rejected with status 0. Requests with invalid file names are fetched
    but not written to their destination. If downloads share a destination, the highest
    ``request_id`` wins. Writes are atomic, and responses are cached in ``work_dir`` for reruns.
    """
    destinations = with_folder_flag(
        requests.select("destination").distinct(), "destination"
    )
    folders = materialize(destinations.filter("is_folder"))
    flagged_requests = lookup_join(requests, folders, ["destination"])
    is_accepted = fill_default(
        is_traversal_safe("destination") & F.isnull("is_folder"), False
    )
    is_storable = is_accepted & is_safe_key("destination")

    responses = fetch_file_responses(
        flagged_requests.filter(is_accepted), client, work_dir
    )
    is_downloaded = is_storable & F.isnotnull("body_file")
    results = materialize(
        lookup_join(flagged_requests, responses, ["url"]).select(
            *requests.columns,
            F.when(is_accepted, status_code())
            .otherwise(REJECTED_STATUS)
            .alias("status_code"),
            is_downloaded.alias("downloaded"),
            is_storable.alias("_is_storable"),
            F.when(is_downloaded, F.struct("request_id", *_SPOOL_SCHEMA.names)).alias(
                "_download"
            ),
        )
    )
    latest_downloads = (
        results.filter("_is_storable")
        .groupBy("destination")
        .agg(F.max("_download").alias("winner"))
        .select("destination", *(f"winner.{name}" for name in _SPOOL_SCHEMA.names))
    )
    uris = (
        HadoopPath(requests.sparkSession, p).qualified_uri
        for p in (root, get_spool_path(work_dir))
    )
    ddl = "destination string, file_bytes bigint, file_md5 string"
    file_metadata = materialize(
        map_partitions(
            latest_downloads, "destination", partial(_copy_to_destinations, *uris), ddl
        )
    )
    return lookup_join(
        results.drop("_is_storable", "_download"), file_metadata, ["destination"]
    )


def _spool_bodies(
    spool: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = open_root(spool)

    def spool_body(body: bytes | None, filename: str | None) -> dict:
        if body is not None:
            # Content-addressed file names make writes idempotent across task attempts.
            filename = hashlib.sha256(body).hexdigest()
            write_file_atomic(filesystem, f"{base_path}/{filename}", [body])
        if filename is None:
            return {}
        chunks = (
            read_chunks(filesystem, f"{base_path}/{filename}")
            if body is None
            else [body]
        )
        return dict(
            zip(_SPOOL_SCHEMA.names, (filename, *_size_and_md5(chunks)), strict=True)
        )

    for batch in batches:
        bodies = zip(batch["body"], batch["body_file"], strict=True)
        file_metadata = pa.RecordBatch.from_pylist(
            [spool_body(body.as_py(), filename.as_py()) for body, filename in bodies],
            _SPOOL_SCHEMA,
        )
        response_metadata = batch.drop_columns(["body", "body_file"])
        yield pa.record_batch(
            response_metadata.columns + file_metadata.columns,
            response_metadata.schema.names + _SPOOL_SCHEMA.names,
        )


def _copy_to_destinations(
    root: str, spool: str, winners: Iterator[tuple]
) -> Iterator[tuple]:
    """Copy spooled bodies to their destinations; yield each new or existing file's size and MD5."""
    (target_fs, target_base), (spool_fs, spool_base) = open_root(root), open_root(spool)
    for destination, body_file, *file_metadata in winners:
        path = f"{target_base}/{destination}"
        if body_file is not None:
            write_file_atomic(
                target_fs, path, read_chunks(spool_fs, f"{spool_base}/{body_file}")
            )
            yield destination, *file_metadata
        elif target_fs.get_file_info(path).is_file:
            yield destination, *_size_and_md5(read_chunks(target_fs, path))


def _size_and_md5(chunks: Iterable[bytes]) -> tuple[int, str]:
    size = 0
    digest = hashlib.md5(usedforsecurity=False)
    for chunk in chunks:
        size += len(chunk)
        digest.update(chunk)
    return size, digest.hexdigest()
