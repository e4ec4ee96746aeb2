"""Predefined queries that run the fetch jobs on a data directory by replaying its responses."""

from __future__ import annotations

import secrets
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepub.fetch import calls, downloads, health, records
from lakepub.fetch.replies import ReplayHttpClient
from lakepub.functions.values import fill_default
from lakepub.scratch import new_scratch_dir
from lakepub.serving.loading import KeyLayout
from lakepub.serving.publishing import PublishJob, commit_and_publish, read_alias
from lakepub.serving.stores import FolderStore
from lakepub.sources.tables import read_table
from lakepub.storage.queue import SnapshotQueue


def _create_replay_client(spark: SparkSession, data_dir: str) -> ReplayHttpClient:
    return ReplayHttpClient(read_table(spark, data_dir, "http_replies"))


def _read_json_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "fetch_requests")
    return requests.filter(fill_default("destination", "") == "")


def _read_download_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_requests").filter(
        F.col("destination") != ""
    )


def fetch_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, JSON body and error for each JSON request in ``fetch_requests``."""
    requests = _read_json_requests(spark, data_dir).select("request_id", "url")
    results = calls.fetch_json(
        requests,
        _create_replay_client(spark, data_dir),
        new_scratch_dir(spark, "calls"),
    )
    return results.drop("url")


def fetch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each download in ``fetch_requests`` and return its status and file metadata."""
    requests = _read_download_requests(spark, data_dir).select(
        "request_id", "url", "destination"
    )
    work_dir = new_scratch_dir(spark, "downloads")
    results = downloads.fetch_files(
        requests, _create_replay_client(spark, data_dir), f"{work_dir}/files", work_dir
    )
    return results.drop("url", "destination")


def fetch_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final outcome of each request after up to two retries with no delay."""
    requests = read_table(spark, data_dir, "fetch_requests").select("request_id", "url")
    results = calls.fetch_with_retries(
        requests,
        _create_replay_client(spark, data_dir),
        new_scratch_dir(spark, "calls"),
        wait_seconds=0,
    )
    return results.select("request_id", "attempts", "status_code", "gave_up")


def fetch_enrich_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each item with the offer from its latest request that returned a JSON object."""
    return records.enrich_from_api(
        read_table(spark, data_dir, "item_profiles").select("item_key"),
        _read_json_requests(spark, data_dir).drop("destination"),
        _create_replay_client(spark, data_dir),
        new_scratch_dir(spark, "calls"),
        records.OFFER,
    )


def download_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the requested feed files and return their offers by URL and line number."""
    requests = _read_download_requests(spark, data_dir)
    work_dir = new_scratch_dir(spark, "feeds")
    return records.load_feeds(
        requests, _create_replay_client(spark, data_dir), work_dir, records.OFFER
    ).records


def fetch_health_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-host health metrics for the first attempt of each request."""
    requests = read_table(spark, data_dir, "fetch_requests")
    responses = _create_replay_client(spark, data_dir).get(
        requests.select("url").distinct()
    )
    return health.health_by_host(requests, responses)


def fetch_to_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch item documents from an authenticated API, publish them and return the live table."""
    work_dir = new_scratch_dir(spark, "documents")
    credentials = ("job", secrets.token_hex())
    client = replace(
        _create_replay_client(spark, data_dir), auth=credentials, demands=credentials
    )
    requests = _read_json_requests(spark, data_dir)
    documents = records.fetch_latest_documents(
        requests, client, f"{work_dir}/replies", wait_seconds=0
    )
    queue = SnapshotQueue(spark, f"{work_dir}/queue")
    store = FolderStore(spark, f"{work_dir}/store")
    job = PublishJob(queue, store, "item_documents", KeyLayout(["item_key"]))
    commit_and_publish(documents, job)
    return read_alias(store, job.alias)
