"""Test column functions against pure-Python references, using edge cases and generated values."""

import hashlib
import json
import math
import re
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakepub.functions import addresses, json_text, numbers, text, times, values
from lakepub.runtime import session_settings, create_local_dataframe
from tests.awkward import JSON_LINES, EDGE_CASE_TIMESTAMPS
from tests.by_hand import INVALID_JSON, parse_json_strict
from tests.compare import to_comparable

# Each example is a whole column, so a few examples cover hundreds of values.
property_test_settings = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
)


def column_strategy(element_strategy):
    return st.lists(element_strategy, min_size=40, max_size=80)


def check(spark, type_name, column_fn, cases):
    """Assert that ``column_fn`` returns the expected value for each ``(input, expected)`` case."""
    df = create_local_dataframe(
        spark, [(value,) for value, _ in cases], f"value {type_name}"
    )
    results = df.select(column_fn("value")).toArrow().column(0).to_pylist()
    assert to_comparable(
        [(case[0], actual) for case, actual in zip(cases, results)]
    ) == to_comparable(cases)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_ansi_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.mark.parametrize(
    ("type_name", "absent", "present"),
    [
        ("int", [0], [-1]),
        ("double", [0.0, -0.0], [math.nan, 1e-300]),
        ("decimal(12,2)", [Decimal(0)], [Decimal("0.01")]),
        ("boolean", [False], [True]),
        ("string", [""], ["0", " "]),
        ("binary", [b""], [b"\0"]),
        ("array<int>", [[]], [[None], [0]]),
        ("map<string,int>", [{}], [{"a": None}]),
        ("date", [], [date(1970, 1, 1)]),
        ("struct<a:int>", [], [{"a": None}]),
    ],
)
def test_presence_flag(spark, either_ansi_mode, type_name, absent, present):
    data_type = (
        create_local_dataframe(spark, [], f"value {type_name}").schema[0].dataType
    )
    cases = [(value, 0) for value in [None, *absent]] + [
        (value, 1) for value in present
    ]
    check(
        spark,
        type_name,
        lambda col_name: values.presence_flag(col_name, data_type),
        cases,
    )


def test_fill_default_preserves_nan(spark):
    cases = [(None, 7.0), (math.nan, math.nan), (0.0, 0.0)]
    check(spark, "double", lambda col_name: values.fill_default(col_name, 7.0), cases)


def test_label_by_membership_returns_first_match(spark):
    labels = {"first": ["a", "b"], "empty": [], "second": ["b", "c"]}
    cases = [("b", "first"), ("c", "second"), ("A", "none"), (None, "none")]
    check(
        spark,
        "string",
        lambda col_name: values.label_by_membership(col_name, labels),
        cases,
    )


def test_array_median_edge_cases(spark, either_ansi_mode):
    cases = [
        ([3.0, 1.0, 2.0], 2.0),
        ([4.0, 1.0, 2.0, 3.0], 2.5),
        ([16777217.0], 16777216.0),
        ([], math.nan),
        ([1.0, 2.0, math.nan], math.nan),
        ([1.0, None, math.nan], None),
        (None, None),
    ]
    check(spark, "array<double>", numbers.array_median, cases)


@property_test_settings
@given(lists=column_strategy(st.lists(st.floats(-1e30, 1e30), min_size=1, max_size=9)))
def test_array_median_matches_numpy(spark, lists):
    cases = [(items, float(np.float32(np.median(items)))) for items in lists]
    check(spark, "array<double>", numbers.array_median, cases)


@property_test_settings
@given(
    texts=column_strategy(
        st.text("0011_+-bB2 \n", max_size=7) | st.text("01", min_size=60)
    )
)
@example(
    texts=[
        "1" * 64,
        "1" * 65,
        "-0",
        "-0b_1",
        "0b",
        "0_b1",
        "1_" * 20_000 + "1",
        "\v1\f",
    ]
)
def test_bits_to_decimal_matches_python(spark, texts):
    def compute_expected(bits):
        try:
            return str(Decimal(int(bits, 2)))
        except ValueError:
            return None

    check(
        spark,
        "string",
        numbers.bits_to_decimal,
        [(t, compute_expected(t)) for t in texts],
    )


@property_test_settings
@given(texts=column_strategy(st.text("aZ9\n\r_ é\u2028", max_size=4) | st.text()))
@example(texts=["", "\n", "abc\n", "abc\n\n", "abc\r", "abc\r\n", "٣"])
def test_normalize_key_matches_python_and_is_idempotent(spark, texts):
    cases = [
        (
            t,
            (
                t
                if re.fullmatch("[a-zA-Z0-9]*\n?", t)
                else hashlib.md5(t.encode()).hexdigest()
            ),
        )
        for t in texts
    ]
    check(spark, "string", text.normalize_key, [*cases, (None, None)])
    check(spark, "string", text.normalize_key, [(key, key) for _, key in cases])


@property_test_settings
@given(blobs=column_strategy(st.binary(max_size=5) | st.text().map(str.encode)))
@example(
    blobs=[b"", b"\xef\xbb\xbf\0", b"\xc0\x80", b"\xed\xa0\x80", b"\xf4\x90\x80\x80"]
)
def test_decode_utf8_matches_python(spark, blobs):
    def compute_expected(data):
        try:
            return True, data.decode()
        except UnicodeDecodeError:
            return False, ""

    cases = [(data, compute_expected(data)) for data in blobs]
    check(spark, "binary", text.decode_utf8, [*cases, (None, (None, None))])


@property_test_settings
@given(moments=column_strategy(st.datetimes(datetime(1000, 1, 1))))
@example(moments=EDGE_CASE_TIMESTAMPS[1:])
def test_time_functions_ignore_session_time_zone(spark, moments):
    start_ts = datetime(2024, 1, 1, 0, 0, 0, 900_000)

    def build_time_struct(col_name):
        return F.struct(
            times.elapsed_seconds(times.utc_literal(start_ts), col_name),
            times.hour_start(times.epoch_hours(col_name)),
            times.hour_of_day(col_name),
            times.month_of_year(col_name),
            times.format_timestamp(col_name),
        )

    def compute_expected(ts):
        seconds = (ts.replace(microsecond=0) - datetime(2024, 1, 1)) // timedelta(
            seconds=1
        )
        hour_start = ts.replace(minute=0, second=0, microsecond=0)
        return seconds, hour_start, ts.hour, ts.month, str(ts)

    cases = [(ts, compute_expected(ts)) for ts in moments]
    check(
        spark,
        "timestamp_ntz",
        build_time_struct,
        [*cases, (None, (None, None, 0, 0, None))],
    )


def test_zoned_timestamps_are_converted_to_utc(spark):
    dst_overlap_times = [datetime(2024, 11, 3, hour, 30) for hour in (5, 6)]
    cases = [(ts.replace(tzinfo=timezone.utc), ts) for ts in dst_overlap_times]
    check(spark, "timestamp", times.zoned_to_utc, cases)


JSON_FRAGMENTS = st.sampled_from(
    [*'[]{},:"\\ \n01.-e', '"a"', '"a":', "null", "NaN", "//"]
)


@property_test_settings
@given(texts=column_strategy(st.lists(JSON_FRAGMENTS, max_size=6).map("".join)))
@example(
    texts=[line.decode() for line in JSON_LINES]
    + ["1] [2", '1,"x"]', "-Infinity", "+1"]
)
def test_is_json_matches_a_strict_parser(spark, texts):
    cases = [(t, parse_json_strict(t.encode()) is not INVALID_JSON) for t in texts]
    check(spark, "string", json_text.is_json, [*cases, (None, False)])


def test_row_to_json_serializes_nested_timestamps_and_nulls(spark):
    ts = datetime(2024, 3, 10, 2, 4, 5, 120_000)
    df = create_local_dataframe(
        spark,
        [(None, math.inf, [ts, None], {"at": ts}, {"k": ts.replace(microsecond=0)})],
        "id int, size double, list array<timestamp_ntz>, nested struct<at:timestamp_ntz>, "
        "map map<string,timestamp_ntz>",
    )
    assert json.loads(df.select(json_text.row_to_json(df.schema)).first()[0]) == {
        "id": None,
        "size": "Infinity",
        "list": ["2024-03-10 02:04:05.120000", None],
        "nested": {"at": "2024-03-10 02:04:05.120000"},
        "map": {"k": "2024-03-10 02:04:05"},
    }


def test_is_safe_key(spark):
    safe_keys = ["a", "a/.b/..c", "a b/%2e%2e", "x" * 255]
    unsafe_keys = ["", "/a", "a/", "a//b", "a/./b", "../a", "a/..", "é" * 128, "a\0"]
    cases = [(key, True) for key in safe_keys] + [(key, False) for key in unsafe_keys]
    check(spark, "string", addresses.is_safe_key, cases)


def test_ancestor_folders(spark):
    cases = [("", [""]), ("/", ["", "/"]), ("é//b", ["", "é/", "é//"])]
    cases += [("a/b/", ["", "a/", "a/b/"])]
    check(spark, "string", addresses.ancestor_folders, cases)
