"""HTTP clients that fetch responses over the network or replay them from a recorded table."""

from __future__ import annotations

import threading
import time
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial
from itertools import chain
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepub.functions.values import fill_default
from lakepub.storage.paths import HadoopPath
from lakepub.storage.tasks import (
    CHUNK_BYTES,
    map_partitions,
    open_root,
    write_file_atomic,
)

DEFAULT_TIMEOUT_SECONDS = 0.5
UNAUTHORIZED = 401

# ``http_status`` is null if no response was received. The body is stored inline in ``body`` or,
# if it is large and a spool directory was given, in the file ``body_file`` under that directory.
RESPONSE_SCHEMA = (
    "url string, http_status int, wait_ms int, timed_out boolean, body binary, body_file string, "
    "failure string"
)


class HttpClient(Protocol):
    """Interface for sending HTTP GET requests for a DataFrame of URLs."""

    def get(
        self, urls_df: DataFrame, attempt: int = 1, spool: str | None = None
    ) -> DataFrame:
        """Given distinct URLs, return one ``RESPONSE_SCHEMA`` row per URL, including failures."""


@dataclass(frozen=True)
class ReplayHttpClient:
    """HTTP client that replays recorded responses.

    ``recording`` has the columns ``url``, ``attempt``, ``http_status``, ``wait_ms`` and ``body``,
    with at most one row per URL and attempt. A request with no matching row is a connection
    failure. If ``demands`` holds required credentials, any other ``auth`` gets a 401 response.
    """

    recording: DataFrame
    timeout_seconds: float = DEFAULT_TIMEOUT_SECONDS
    auth: Any = field(default=None, repr=False)
    demands: Any = field(default=None, repr=False)

    def get(
        self, urls_df: DataFrame, attempt: int = 1, spool: str | None = None
    ) -> DataFrame:
        if self.demands in (None, self.auth):
            responses_df = urls_df.join(
                self.recording.filter(F.col("attempt") == attempt), "url", "left"
            )
        else:
            auth_error = {"http_status": UNAUTHORIZED, "wait_ms": 0, "body": b""}
            responses_df = urls_df.withColumns(
                {name: F.lit(value) for name, value in auth_error.items()}
            )
        return responses_df.select(
            "url",
            "http_status",
            "wait_ms",
            fill_default(F.col("wait_ms") / 1000 > self.timeout_seconds, False).alias(
                "timed_out"
            ),
            "body",
            F.lit(None).cast("string").alias("body_file"),
            F.when(F.isnull("http_status"), "no connection").alias("failure"),
        )


@dataclass(frozen=True)
class NetworkReplies:
    """HTTP client that sends GET requests from the executors, which need ``requests`` installed.

    Each task runs ``calls_per_task`` concurrent requests, with one session per thread to reuse
    connections. ``auth`` is any value ``requests`` accepts, such as a (user, password) tuple.
    ``new_session`` is an optional session factory for configuring proxies, headers or adapters.
    """

    timeout_seconds: float = DEFAULT_TIMEOUT_SECONDS
    auth: Any = field(default=None, repr=False)
    calls_per_task: int = 8
    new_session: Callable[[], Any] | None = None

    def get(
        self, urls_df: DataFrame, attempt: int = 1, spool: str | None = None
    ) -> DataFrame:
        fetch_partition = partial(
            self._call_all,
            spool and HadoopPath(urls_df.sparkSession, spool).qualified_uri,
        )
        # JSON bodies can be arbitrarily large, so keep batches small to limit memory use.
        return map_partitions(
            urls_df,
            "url",
            fetch_partition,
            RESPONSE_SCHEMA,
            rows_per_batch=self.calls_per_task,
        )

    def _call_all(
        self, spool: str | None, url_rows: Iterator[tuple]
    ) -> Iterator[tuple]:
        import requests

        sessions = {}

        def fetch_url(url: str) -> tuple:
            thread_id = threading.get_ident()
            if thread_id not in sessions:
                sessions[thread_id] = (self.new_session or requests.Session)()
            return self._call(sessions[thread_id], url, spool)

        try:
            with ThreadPoolExecutor(self.calls_per_task) as pool:
                in_flight = deque()
                for (url,) in url_rows:
                    in_flight.append(pool.submit(fetch_url, url))
                    if len(in_flight) > 4 * self.calls_per_task:
                        yield in_flight.popleft().result()
                yield from (future.result() for future in in_flight)
        finally:
            for session in sessions.values():
                session.close()

    def _call(self, session: Any, url: str, spool: str | None) -> tuple:
        import requests
        from urllib3.exceptions import HTTPError, ReadTimeoutError

        status = body = body_file = failure = None
        timed_out, start = False, time.monotonic()
        try:
            with session.get(
                url, timeout=self.timeout_seconds, auth=self.auth, stream=True
            ) as response:
                if response.status_code == 200:
                    body, body_file = _read_or_spool_body(
                        response.iter_content(CHUNK_BYTES), spool
                    )
                status = response.status_code
        except (requests.RequestException, HTTPError, ValueError) as error:
            # A read timeout while streaming the body is wrapped in a connection error.
            causes = (error, *error.args)
            timed_out = any(
                isinstance(c, requests.Timeout | ReadTimeoutError) for c in causes
            )
            failure = repr(error)
        wait_ms = int((time.monotonic() - start) * 1000)
        return url, status, wait_ms, timed_out, body, body_file, failure


def _read_or_spool_body(
    chunks: Iterator[bytes], spool: str | None
) -> tuple[bytes | None, str | None]:
    """Return ``(body, body_file)``, spilling to ``spool``, if set, once the body exceeds a chunk."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        if spool is not None and len(buffer) > CHUNK_BYTES:
            (storage, base_path), file_name = open_root(spool), uuid.uuid4().hex
            write_file_atomic(
                storage, f"{base_path}/{file_name}", chain([buffer], chunks)
            )
            return None, file_name
    return bytes(buffer), None
