"""Parse JSON from API responses and downloaded feed files into typed records."""

from __future__ import annotations

import io
import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepub.fetch.calls import (
    json_or_null,
    fetch_json_responses,
    fetch_final_responses,
)
from lakepub.fetch.downloads import fetch_file_responses, get_spool_path
from lakepub.fetch.replies import HttpClient
from lakepub.functions.json_text import (
    is_json,
    extract_json_fields,
    starts_with_json_object,
    cast_json_fields,
)
from lakepub.operators.keyed import deduplicate_by_key
from lakepub.operators.lookup import lookup_join
from lakepub.operators.records import RecordSchema, conform
from lakepub.scratch import materialize
from lakepub.storage.paths import HadoopPath
from lakepub.storage.tasks import CHUNK_BYTES, map_partitions, open_root

log = logging.getLogger(__name__)

OFFER = RecordSchema(
    types={"title": "string", "rating": "double", "stock": "bigint"},
    defaults={"title": "", "rating": 0, "stock": 0},
)


def parse_records(
    df: DataFrame, json_col: str, schema: RecordSchema, keep: Sequence[str]
) -> DataFrame:
    """Parse a JSON object column with ``schema``, using defaults for missing or mistyped fields."""
    extracted = df.select(
        *keep, extract_json_fields(json_col, list(schema.types)).alias("_members")
    )
    return conform(
        extracted.withColumns(cast_json_fields("_members", schema.types)), schema, keep
    )


def enrich_from_api(
    items: DataFrame,
    requests: DataFrame,
    client: HttpClient,
    path: str,
    schema: RecordSchema,
) -> DataFrame:
    """Enrich each ``item_key`` with the record from its latest request that returned a JSON object.

    Items with no such request get a null ``request_id`` and the schema's defaults.
    """
    json_objects = (
        fetch_json_responses(requests, client, path)
        .filter(starts_with_json_object("json"))
        .select("url", "json")
    )
    successful = lookup_join(
        requests.select("item_key", "request_id", "url"), json_objects, ["url"], "inner"
    )
    latest = deduplicate_by_key(successful.drop("url"), ["item_key"], ["request_id"])
    enriched = items.join(latest, "item_key", "left")
    return parse_records(enriched, "json", schema, keep=[*items.columns, "request_id"])


def fetch_latest_documents(
    requests: DataFrame, client: HttpClient, path: str, wait_seconds: float = 300
) -> DataFrame:
    """Return the latest request per ``item_key`` that yields valid JSON within two retries.

    Each row has the ``request_id``, the URL's ``attempts`` and the body as ``response_json``.
    Responses from all attempts, including failures, are cached under ``path``. Failures are logged.
    """
    item_requests = requests.select("item_key", "request_id", "url")
    responses = fetch_final_responses(
        item_requests, client, path, wait_seconds=wait_seconds
    )
    response_json = json_or_null("body", F.col("status_code")).alias("response_json")
    json_responses = materialize(responses.select("url", "attempts", response_json))
    if failed_count := json_responses.filter(F.isnull("response_json")).count():
        log.warning(
            "URLs that gave no JSON document: %d; see their replies in %s",
            failed_count,
            path,
        )
    documents = json_responses.dropna()
    successful = lookup_join(
        item_requests.dropna(), documents.select("url"), ["url"], "left_semi"
    )
    latest = materialize(deduplicate_by_key(successful, ["item_key"], ["request_id"]))
    return lookup_join(latest, documents, ["url"], "inner").drop("url")


@dataclass(frozen=True)
class FeedLoadResult:
    """Result of a feed load: the loaded records and the quarantined files and lines."""

    records: DataFrame
    quarantine: DataFrame


def load_feeds(
    requests: DataFrame, client: HttpClient, path: str, schema: RecordSchema
) -> FeedLoadResult:
    """Download each distinct ``url`` and load it as JSON Lines under the new directory ``path``.

    Writes the Parquet table ``<path>/lines`` in a single pass, partitioned by ``status``: 'loaded'
    for valid records, and 'bad_line' and 'not_utf8' for quarantined data. Blank lines are skipped
    but still count toward line numbers.
    """
    table_path = f"{path}/lines"
    downloads = fetch_file_responses(requests, client, path).filter(
        F.isnotnull("body_file")
    )

    line = F.col("line")
    is_loaded = F.col("status") == "loaded"
    status = (
        F.when(line.isNull(), "not_utf8")
        .when(starts_with_json_object(line) & is_json(line), "loaded")
        .otherwise("bad_line")
    )
    lines = (
        _read_lines(downloads, get_spool_path(path))
        .withColumn("status", status)
        .withColumns(
            {"good_line": F.when(is_loaded, line), "line": F.when(~is_loaded, line)}
        )
    )
    audit_columns = ["url", "line_number", "line", "status"]
    parsed = parse_records(lines, "good_line", schema, keep=audit_columns)
    parsed.write.partitionBy("status").parquet(table_path)

    stored_lines = requests.sparkSession.read.schema(parsed.schema).parquet(table_path)
    return FeedLoadResult(
        records=stored_lines.filter(is_loaded).select(
            "url", "line_number", *schema.types
        ),
        quarantine=stored_lines.filter(~is_loaded).select(*audit_columns),
    )


def _read_lines(downloads: DataFrame, root: str) -> DataFrame:
    """Return ``url``, ``line_number`` and ``line`` for each non-blank line.

    A file with invalid UTF-8 yields one row with null ``line_number`` and ``line``. Spark's text
    source is not used because it would list all files in one process and has no line numbers.
    """
    blocks = map_partitions(
        downloads.select("url", "body_file"),
        "url",
        partial(_read_blocks, HadoopPath(downloads.sparkSession, root).qualified_uri),
        "url string, first_line int, block string",
        rows_per_batch=256,
    )
    exploded_lines = F.posexplode_outer(F.split("block", "\n")).alias("offset", "line")
    return (
        blocks.select("url", "first_line", exploded_lines)
        .filter(F.isnull("line") | F.col("line").rlike(r"\S"))
        .select(
            "url", (F.col("first_line") + F.col("offset")).alias("line_number"), "line"
        )
    )


def _read_blocks(root: str, files: Iterator[tuple]) -> Iterator[tuple]:
    """Yield line-aligned blocks for each file, or one null block if it contains invalid UTF-8."""
    filesystem, base_path = open_root(root)
    for url, filename in files:
        try:
            newline_counts = [
                block.count("\n")
                for block in _iter_text_blocks(filesystem, f"{base_path}/{filename}")
            ]
        except UnicodeDecodeError:
            yield url, None, None
            continue
        first_line = 1
        for block, count in zip(
            _iter_text_blocks(filesystem, f"{base_path}/{filename}"),
            newline_counts,
            strict=True,
        ):
            yield url, first_line, block
            first_line += count


def _iter_text_blocks(filesystem: fs.FileSystem, path: str) -> Iterator[str]:
    with io.BufferedReader(filesystem.open_input_file(path)) as stream:
        while block := stream.read(CHUNK_BYTES):
            yield (block + stream.readline()).decode()
