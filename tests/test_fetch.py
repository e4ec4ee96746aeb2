"""Test fetch jobs against pure-Python reference implementations, without network access."""

import hashlib
import io
import re
import sys

import pytest
import requests
from pyspark import cloudpickle
from urllib3 import HTTPResponse

from lakepub.fetch import calls, downloads, queries, records
from lakepub.fetch.replies import NetworkReplies, ReplayHttpClient
from lakepub.runtime import create_local_dataframe
from lakepub.storage.tasks import CHUNK_BYTES
from tests.awkward import write_edge_case_tables
from tests.builders import INJECTED_ERROR_MESSAGE
from tests.by_hand import (
    INVALID_JSON,
    extract_offer_fields,
    parse_json_strict,
    read_table_rows,
)
from tests.compare import assert_rows_equal

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LARGE_FEED = b"".join(
    b'{"title":"\xc3\xa9","stock":%d}\n' % line_number
    for line_number in range(1, 50_001)
)


def get_first_responses(data_dir):
    """Yield ``(request, status, body, within_timeout)`` for each request's first attempt."""
    responses = {
        r["url"]: r
        for r in read_table_rows(data_dir, "http_replies")
        if r["attempt"] == 1
    }
    for request in read_table_rows(data_dir, "fetch_requests"):
        response = responses.get(request["url"], {})
        within_timeout = (response.get("wait_ms") or 0) <= 500
        yield request, response.get("http_status"), response.get("body"), within_timeout


def test_fetch_json_matches_reference(spark, data_dir):
    def compute_expected(status, body, within_timeout):
        if not within_timeout:
            return 408, "{}", "requests_408"
        if status not in (None, 200):
            return status, "{}", "requests_not_200"
        if status is None or parse_json_strict(body) is INVALID_JSON:
            return 500, "{}", "requests_500"
        return 200, body.decode(), ""

    results = queries.fetch_json(spark, data_dir).collect()
    assert_rows_equal(
        [row[:4] for row in results],
        [
            (request["request_id"], *compute_expected(*response))
            for request, *response in get_first_responses(data_dir)
            if not request["destination"]
        ],
    )
    for row in results:
        assert row.error_code in row.err_message and bool(row.error_code) == bool(
            row.err_message
        )


def test_enriched_items_match_reference(spark, data_dir):
    valid_offers = sorted(
        (
            request["request_id"],
            request["item_key"],
            extract_offer_fields(parse_json_strict(body)),
        )
        for request, status, body, within_timeout in get_first_responses(data_dir)
        if not request["destination"] and status == 200 and within_timeout
        if isinstance(parse_json_strict(body), dict)
    )
    latest_by_item = {
        item_key: (request_id, *fields) for request_id, item_key, fields in valid_offers
    }
    item_keys = [row["item_key"] for row in read_table_rows(data_dir, "item_profiles")]
    expected = [
        (item_key, *latest_by_item.get(item_key, (None, *extract_offer_fields({}))))
        for item_key in item_keys
    ]
    assert_rows_equal(queries.fetch_enrich_items(spark, data_dir), expected)


def test_loaded_feeds_match_reference(spark, data_dir):
    feeds = {
        request["url"]: body
        for request, status, body, within_timeout in get_first_responses(data_dir)
        if request["destination"] and status == 200 and within_timeout
        if body not in (None, b'{"detail":"Not Found"}')
        if body.decode(errors="replace").encode() == body
    }
    expected = [
        (url, line_number, *extract_offer_fields(value))
        for url, body in feeds.items()
        for line_number, value in enumerate(
            map(parse_json_strict, body.split(b"\n")), 1
        )
        if isinstance(value, dict)
    ]
    assert_rows_equal(queries.download_and_load(spark, data_dir), expected)


def test_published_documents_match_reference(spark, data_dir):
    responses = {
        (r["url"], r["attempt"]): r for r in read_table_rows(data_dir, "http_replies")
    }
    latest_by_item = {}
    for request in sorted(
        read_table_rows(data_dir, "fetch_requests"), key=lambda r: r["request_id"]
    ):
        for attempt in (1, 2, 3):
            response = responses.get((request["url"], attempt), {})
            status = (
                408
                if (response.get("wait_ms") or 0) > 500
                else response.get("http_status") or 500
            )
            if status not in (408, 429, *range(500, 600)):
                break
        is_item_request = not request["destination"] and request["item_key"] is not None
        if (
            is_item_request
            and status == 200
            and parse_json_strict(response["body"]) is not INVALID_JSON
        ):
            latest_by_item[request["item_key"]] = (
                request["request_id"],
                attempt,
                response["body"].decode(),
            )
    assert_rows_equal(
        queries.fetch_to_serving(spark, data_dir),
        [(k, *v) for k, v in latest_by_item.items()],
    )


def test_large_and_deeply_nested_json_is_accepted(spark, tmp_path):
    nested_json = "[" * 1100 + "]" * 1100
    expected_by_body = {
        '{"title":"%s"}' % ("x" * 21_000_000): (21_000_000, 0, 0),
        '{"stock":%s,"title":"ab","rating":2}' % ("9" * 1200): (2, 2, 0),
        '{"other":%s,"stock":3}' % nested_json: (0, 0, 3),
        '{"title":"a","title":{"x":1,"x":2},"stock":4}': (0, 0, 4),
    }
    data_dir = write_edge_case_tables(
        tmp_path,
        fetch_requests=[
            (2 * n + i, n, str(n), "file" * i) for n in range(1, 5) for i in (0, 1)
        ],
        http_replies=[
            (str(n), 1, 200, 1, body.encode())
            for n, body in enumerate(expected_by_body, 1)
        ],
    )
    sizes_df = queries.fetch_json(spark, data_dir).selectExpr(
        "status_code", "length(response_json)"
    )
    assert_rows_equal(sizes_df, [(200, len(body)) for body in expected_by_body])
    for query in (queries.fetch_enrich_items, queries.download_and_load):
        actual_df = (
            query(spark, data_dir)
            .dropna()
            .selectExpr("length(title)", "rating", "stock")
        )
        assert_rows_equal(actual_df, expected_by_body.values())


class StallingBody(io.BytesIO):
    def read(self, size=-1):
        return super().read(size) or self.stall()

    def stall(self):
        raise TimeoutError


class FakeHttpService(requests.adapters.HTTPAdapter):
    """HTTP adapter that selects a canned response or error by the URL's last path segment."""

    def send(self, request, timeout=None, **_):
        endpoint = request.url.rpartition("/")[2]
        if endpoint in ("slow", "down"):
            raise {"slow": requests.ConnectTimeout, "down": requests.ConnectionError}[
                endpoint
            ]()
        echo_body = f'["{request.headers.get("Authorization")}", {timeout}]'.encode()
        bodies = {
            "echo": echo_body,
            "large": LARGE_FEED,
            "none": b"null",
            "latin": b"{}\n\xe9",
        }
        body = (
            StallingBody(LARGE_FEED)
            if endpoint == "stall"
            else io.BytesIO(bodies.get(endpoint, b"<p>"))
        )
        status = 404 if endpoint == "missing" else 200
        response = HTTPResponse(body, status=status, preload_content=False)
        return self.build_response(request, response)


def network(**options):
    def create_session():
        session = requests.Session()
        session.mount("https://", FakeHttpService())
        return session

    return NetworkReplies(new_session=create_session, **options)


def make_requests_df(spark, *endpoints):
    rows = [
        (i, f"https://test.invalid/{endpoint}", f"in/{endpoint}")
        for i, endpoint in enumerate(endpoints)
    ]
    return create_local_dataframe(
        spark, rows, "request_id bigint, url string, destination string"
    )


def test_network_client_uses_same_result_format_as_replay(spark, tmp_path):
    requests_df = make_requests_df(
        spark, "echo", "page", "missing", "slow", "stall", "down"
    )
    malformed_df = create_local_dataframe(
        spark, [(9, "no url", None)], "id bigint, url string, path string"
    )
    # Dummy credentials, used only in this test.
    client = network(auth=("user", "pass"), timeout_seconds=2)
    results_df = calls.fetch_json(
        requests_df.union(malformed_df), client, str(tmp_path)
    )
    assert_rows_equal(
        results_df.select("request_id", "status_code", "response_json", "error_code"),
        [
            (0, 200, '["Basic dXNlcjpwYXNz", 2]', ""),
            (1, 500, "{}", "requests_500"),
            (2, 404, "{}", "requests_not_200"),
            (3, 408, "{}", "requests_408"),
            (4, 408, "{}", "requests_408"),
            (5, 500, "{}", "requests_500"),
            (9, 500, "{}", "requests_500"),
        ],
    )


def test_large_download_is_streamed_and_failures_leave_no_file(spark, tmp_path):
    assert len(LARGE_FEED) > 2 * CHUNK_BYTES
    requests_df = make_requests_df(spark, "large", "none", "stall", "../../page")
    output_dir = tmp_path / "a/root"
    for _ in range(2):
        results_df = downloads.fetch_files(
            requests_df, network(), str(output_dir), str(tmp_path / "work")
        )
        assert_rows_equal(
            results_df.drop("url", "destination"),
            [
                (0, 200, True, len(LARGE_FEED), hashlib.md5(LARGE_FEED).hexdigest()),
                (1, 200, False, None, None),
                (2, 408, False, None, None),
                (3, 0, False, None, None),
            ],
        )
    assert [path for path in output_dir.parent.rglob("*") if path.is_file()] == [
        output_dir / "in/large"
    ]
    assert len(list((tmp_path / "work/spool").iterdir())) == 1


def test_response_bodies_are_not_shuffled(spark, tmp_path, as_if_large, written_plans):
    downloads.fetch_files(
        make_requests_df(spark, "page"), network(), f"{tmp_path}/files", str(tmp_path)
    )
    shuffle_inputs = "".join(re.findall(r"Exchange\nInput .*", "".join(written_plans)))
    assert "body_file#" in shuffle_inputs and "body#" not in shuffle_inputs
    assert (tmp_path / "files/in/page").read_bytes() == b"<p>"


def test_restart_refetches_only_the_uncommitted_shard(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(calls, "CALLS_PER_COMMIT", 10)
    urls_df = spark.range(30).selectExpr("string(id) AS url")
    shards = []

    def fetch_shard(shard_df):
        shards.append(sorted(shard_df.collect()))
        if len(shards) == 3:
            raise OSError(INJECTED_ERROR_MESSAGE)
        return shard_df

    with pytest.raises(OSError, match=INJECTED_ERROR_MESSAGE):
        calls.fetch_with_cache(urls_df, fetch_shard, str(tmp_path))
    assert_rows_equal(
        calls.fetch_with_cache(urls_df, fetch_shard, str(tmp_path)), urls_df
    )
    assert sorted(sum(shards[3:], [])) == shards[2]


def test_lines_are_numbered_across_blocks_and_bad_input_is_quarantined(spark, tmp_path):
    requests_df = make_requests_df(spark, "large", "latin", "page")
    result = records.load_feeds(requests_df, network(), str(tmp_path), records.OFFER)
    assert (
        result.records.count()
        == result.records.filter("line_number = stock").count()
        == 50_000
    )
    assert_rows_equal(
        result.quarantine.drop("url"),
        [(None, None, "not_utf8"), (1, "<p>", "bad_line")],
    )


class ResponseSourceSpy:
    """Record requests sent to a response source, and raise ``OSError`` on attempt ``stop_at``."""

    def __init__(self, source, stop_at=None):
        self.source = source
        self.stop_at = stop_at
        self.calls = []

    def get(self, urls_df, attempt=1, spool=None):
        if attempt == self.stop_at:
            raise OSError(INJECTED_ERROR_MESSAGE)
        self.calls += [(attempt, url) for (url,) in urls_df.collect()]
        return self.source.get(urls_df, attempt, spool)


def test_retries_resume_without_refetching_cached_responses(
    spark, tmp_path, monkeypatch
):
    responses_df = create_local_dataframe(
        spark,
        [("a", 1, 200, 1, b"A"), ("b", 1, 503, 1, None), ("b", 2, 200, 1, b"B")],
        "url string, attempt int, http_status int, wait_ms int, body binary",
    )
    urls_df = create_local_dataframe(spark, ["a", "b", "b"], "url string")
    delays = []
    monkeypatch.setattr(calls, "sleep", delays.append)
    failing_spy = ResponseSourceSpy(ReplayHttpClient(responses_df), stop_at=2)
    with pytest.raises(OSError, match=INJECTED_ERROR_MESSAGE):
        calls.fetch_with_retries(urls_df, failing_spy, str(tmp_path), wait_seconds=0)
    resumed_spy = ResponseSourceSpy(ReplayHttpClient(responses_df))
    results_df = calls.fetch_with_retries(
        urls_df, resumed_spy, str(tmp_path), wait_seconds=7
    )
    assert (sorted(failing_spy.calls), resumed_spy.calls, delays) == (
        [(1, "a"), (1, "b")],
        [(2, "b")],
        [7],
    )
    assert_rows_equal(
        results_df, [("a", 1, 200, b"A", False)] + [("b", 2, 200, b"B", False)] * 2
    )
    calls.fetch_with_retries(urls_df, resumed_spy, str(tmp_path), wait_seconds=7)
    assert (resumed_spy.calls, delays) == ([(2, "b")], [7])
