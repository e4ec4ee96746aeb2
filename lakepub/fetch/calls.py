"""Fetch a table of URLs. Each distinct URL is fetched once, and failures are returned as rows."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from time import sleep

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakepub.fetch.replies import HttpClient
from lakepub.functions.json_text import is_json
from lakepub.functions.text import utf8_or_null
from lakepub.functions.values import fill_default
from lakepub.operators.lookup import lookup_join
from lakepub.runtime import union_all
from lakepub.scratch import materialize
from lakepub.storage.versions import VersionedDataset

OK = 200
TIMED_OUT = 408
TOO_MANY_REQUESTS = 429
FAILED = 500

# Approximate number of requests per commit. Limits the work repeated after an interruption.
CALLS_PER_COMMIT = 1_000_000

# Downstream consumers of fetch results match on these error codes.
TIMEOUT_ERROR = "requests_408"
CALL_ERROR = "requests_500"
STATUS_ERROR = "requests_not_200"


def status_code() -> Column:
    """Return a response's HTTP status, using 408 for a timeout and 500 for no response."""
    return F.when(F.col("timed_out"), TIMED_OUT).otherwise(
        fill_default("http_status", FAILED)
    )


def json_or_null(body: str, status: Column) -> Column:
    """Return the decoded body if it is a single strict JSON value with status 200, else null."""
    text = F.when(status == OK, utf8_or_null(body))
    return F.when(is_json(text), text)


def fetch_with_cache(
    requests: DataFrame,
    fetch_fn: Callable[[DataFrame], DataFrame],
    path: str,
    wait_seconds: float = 0,
) -> DataFrame:
    """Run ``fetch_fn`` on distinct non-null URLs not cached at ``path`` and return all results.

    HTTP requests are side effects, and lazy evaluation would repeat them on every action. Results
    are committed in shards by URL hash, so an interrupted job resumes from its unfinished shard.
    Sleeps for ``wait_seconds`` first, but only if there are URLs to fetch.
    """
    cache = VersionedDataset(requests.sparkSession, path)
    urls = requests.select("url").filter(F.isnotnull("url")).distinct()
    cache_exists = cache.exists()
    urls = materialize(
        urls.join(cache.read(), "url", "left_anti") if cache_exists else urls
    )
    num_shards = math.ceil(urls.count() / CALLS_PER_COMMIT)
    if num_shards and wait_seconds:
        sleep(wait_seconds)
    for shard in range(num_shards):
        cache.append(
            fetch_fn(urls.filter(F.pmod(F.crc32("url"), F.lit(num_shards)) == shard))
        )
    if not num_shards and not cache_exists:
        cache.clear(fetch_fn(urls).schema)
    return cache.read()


def fetch_json_responses(
    requests: DataFrame, source: HttpClient, path: str
) -> DataFrame:
    """Fetch and cache each URL's response, replacing the body with ``json`` (null on failure)."""

    def fetch_urls(urls: DataFrame) -> DataFrame:
        responses = source.get(urls).withColumn(
            "json", json_or_null("body", status_code())
        )
        return responses.drop("body", "body_file")

    return fetch_with_cache(requests, fetch_urls, path)


def fetch_json(requests: DataFrame, source: HttpClient, path: str) -> DataFrame:
    """Fetch each request's ``url`` without retries, caching the results at ``path``.

    Adds ``status_code``, ``response_json``, ``error_code`` and ``err_message``. Only status 200
    with a strict JSON body is a success; any other result has the body '{}' and an error.
    """
    succeeded = F.isnotnull("json")
    timed_out = F.col("timed_out")
    bad_status = F.col("http_status") != OK
    error_code = (
        F.when(succeeded, "")
        .when(timed_out, TIMEOUT_ERROR)
        .when(bad_status, STATUS_ERROR)
        .otherwise(CALL_ERROR)
    )
    reason = (
        F.when(timed_out, "no reply in time")
        .when(bad_status, F.format_string("status %d", "http_status"))
        .when(F.isnull("url"), "no URL given")
        .otherwise(fill_default("failure", "the body is not JSON"))
    )
    message = F.concat_ws(": ", error_code, "url", reason)
    return lookup_join(
        requests, fetch_json_responses(requests, source, path), ["url"]
    ).select(
        *requests.columns,
        F.when(error_code == CALL_ERROR, FAILED)
        .otherwise(status_code())
        .alias("status_code"),
        fill_default("json", "{}").alias("response_json"),
        error_code.alias("error_code"),
        F.when(succeeded, "").otherwise(message).alias("err_message"),
    )


def fetch_with_retries(
    requests: DataFrame,
    source: HttpClient,
    path: str,
    max_retries: int = 2,
    wait_seconds: float = 300,
) -> DataFrame:
    """Fetch each request's ``url``, retrying transient failures.

    Adds ``attempts``, the final ``status_code`` and ``body``, and ``gave_up``. Each attempt's
    responses are cached under ``path``, so a rerun resumes where the previous run stopped.
    """
    responses = fetch_final_responses(requests, source, path, max_retries, wait_seconds)
    return lookup_join(requests, responses, ["url"]).fillna(
        {"attempts": 0, "status_code": FAILED, "gave_up": True}
    )


def fetch_final_responses(
    requests: DataFrame,
    source: HttpClient,
    path: str,
    max_retries: int = 2,
    wait_seconds: float = 300,
) -> DataFrame:
    """Return one row per distinct non-null ``url`` with the :func:`fetch_with_retries` columns."""
    status = status_code()
    is_retryable = status.isin(TIMED_OUT, TOO_MANY_REQUESTS) | status.between(500, 599)
    pending, completed = requests, []
    for attempt in range(1, max_retries + 2):
        fetch_fn = partial(source.get, attempt=attempt)
        delay = wait_seconds if attempt > 1 else 0
        results = fetch_with_cache(
            pending, fetch_fn, f"{path}/attempt-{attempt}", delay
        ).select(
            "url",
            F.lit(attempt).alias("attempts"),
            status.alias("status_code"),
            "body",
            is_retryable.alias("gave_up"),
        )
        completed.append(results.filter("NOT gave_up"))
        pending = results.filter("gave_up")
    return union_all([*completed, pending])
