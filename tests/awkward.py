"""Small edge-case tables. All data is synthetic, and the malformed text is intentional."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from hashlib import md5
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT, TIME = pa.string(), pa.timestamp("us")
LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()

_FEATURE_TYPES = {
    "item_key": LONG,
    "end_month": INT,
    "duration_hours": DOUBLE,
    "prior_count": LONG,
    "running_min": DOUBLE,
    "has_kind": INT,
}
_LISTING_TYPES = {"object_key": TEXT, "etag": TEXT, "last_modified": TIME}

SCHEMAS = {
    "lake_records": {
        "row_id": LONG,
        "entity_id": LONG,
        "item_key": LONG,
        "measure": DOUBLE,
        "payload": TEXT,
        "kind": TEXT,
        "score_text": TEXT,
        "tier": TEXT,
        "deleted": INT,
        "tags": pa.list_(TEXT),
        "started_at": TIME,
        "ended_at": TIME,
        "landed_at": TIME,
    },
    "item_profiles": {
        "item_key": LONG,
        "external_ref": TEXT,
        "readings": pa.list_(DOUBLE),
        "flag_bits": TEXT,
        "raw_note": pa.binary(),
        "price": pa.decimal128(12, 2),
        "pack_size": INT,
        "mass": DOUBLE,
        "is_active": pa.bool_(),
        "extent": pa.struct({"width": DOUBLE, "height": DOUBLE}),
        "listed_on": pa.date32(),
        "updated_at": TIME,
    },
    "snapshot_rows": {"queue_name": TEXT, "snapshot_name": TEXT, **_FEATURE_TYPES},
    "queue_objects": _LISTING_TYPES,
    "table_pointers": {"table_alias": TEXT, "live_table": TEXT, "standby_table": TEXT},
    "serving_rows": {"table_name": TEXT, **_FEATURE_TYPES},
    "bucket_objects": {**_LISTING_TYPES, "size_bytes": LONG},
    "delete_requests": {"object_key": TEXT, "requested_at": TIME},
    "fetch_requests": {
        "request_id": LONG,
        "item_key": LONG,
        "url": TEXT,
        "destination": TEXT,
    },
    "http_replies": {
        "url": TEXT,
        "attempt": INT,
        "http_status": INT,
        "wait_ms": INT,
        "body": pa.binary(),
    },
}

EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 58, 500_000),
    datetime(2024, 1, 1, 0, 0, 0, 900_000),
    datetime(2024, 1, 1, 0, 0, 1, 100_000),
    # DST transitions in New York: the first time doesn't exist and the second is ambiguous.
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 7, 1),
    datetime(2024, 10, 1, 0, 29, 59, 999_999),
    datetime(2024, 12, 24),
    datetime(2024, 12, 24, 0, 0, 0, 1),
    datetime(2099, 6, 1, 12),
]
EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -2.5,
    1.0,
    1.0,
    7.25,
    16777217.0,
]

JSON_LINES = [
    b'{"title":"pen","rating":4.5,"stock":7}',
    b' {"title": "z\xc3\xbc\\u00e9\\ud83e\\udded", "rating": 4, "stock": -0}\r',
    b'{"title":9,"rating":"4.5","stock":7.0}',
    b'{"title":"first","title":"last","stock":1,"stock":"2","rating":1e2}',
    b'{"Title":"case","seller":{"stock":3,"stock":4},"stock":9223372036854775807}',
    b'{"title":{"a":1,"a":2},"rating":[1],"stock":9223372036854775808}',
    b'{"title":null,"rating":123456789012345678901234567890123456789012,"stock":1e2}',
    b'{"title":"","rating":true,"stock":false}',
    b"{}",
    b'{"rating":NaN}',
    b"{'title':'quoted'}",
    b'{"title":"pen"} ok',
    b'{"title":"pen"}{"title":"ink"}',
    b'{"title":"tab\there"}',
    b'{"stock":01}',
    b'{"stock":1,}',
    b'{"title":"cut',
    b'[{"title":"listed"}]',
    b"\xef\xbb\xbf{}",
    b"1,2",
    b" 12 ",
    b'"text"',
    b"null",
    b'{"detail":"Not Found"}',
    b"",
    b"\r",
]


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table to ``data_dir``. Tables missing from ``rows_by_table`` are empty."""
    for name, columns in SCHEMAS.items():
        records = [
            dict(zip(columns, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_edge_case_tables(
    data_dir: Path, seed: int = 1, **overrides: list[tuple]
) -> str:
    """Write edge-case tables to ``data_dir``, replacing any tables named in ``overrides``."""
    rng = random.Random(seed)
    tables = {
        "lake_records": _generate_lake_rows(rng),
        "item_profiles": _generate_profile_rows(rng),
        **_generate_queue_and_serving_tables(rng),
        **_bucket(rng),
        **_generate_http_tables(rng),
    }
    return write_tables(data_dir, tables | overrides)


def _rows(rng: random.Random, count: int, *choices: list) -> list[tuple]:
    return [tuple(rng.choice(values) for values in choices) for _ in range(count)]


def _generate_lake_rows(rng: random.Random) -> list[tuple]:
    timestamps = [
        datetime(2024, 1, 1) + timedelta(seconds=rng.randrange(31_000_000))
        for _ in range(9)
    ]
    rows = _rows(
        rng,
        600,
        [None, 2**62 + 1, *range(150)],
        [None, 0, 1, 1, 1, 1, 2, 3, 2**62 + 1],
        [None, 1, 1, 2, 3, 4, 5],
        EDGE_CASE_NUMBERS,
        [None, "", '{"a":"\\n"}', 'line\nbreak\r\t"\0\u2028', "\uffff", "🧭"],
        [
            None,
            "",
            " ",
            "0",
            "view",
            "click",
            "purchase",
            "signup",
            "error",
            "Error",
            "zü",
        ],
        [
            None,
            "",
            "pinned",
            "pinned",
            "Pinned",
            "n/a",
            "100",
            " 150 ",
            "1.5e2",
            "+120",
            "1,250",
        ],
        [None, "a", "D", *"AAABBBCCC"],
        [None, 1, -1, *[0] * 12],
        [
            None,
            ["blocked"],
            [None],
            ["x", None],
            ["Blocked"],
            ["x", "y"],
            *[[], ["x"]] * 4,
        ],
        EDGE_CASE_TIMESTAMPS + timestamps,
        EDGE_CASE_TIMESTAMPS + timestamps,
        EDGE_CASE_TIMESTAMPS,
    )
    duplicate_row = (
        7,
        1,
        1,
        1.0,
        "p",
        "view",
        "pinned",
        "A",
        0,
        [],
        EDGE_CASE_TIMESTAMPS[2],
        EDGE_CASE_TIMESTAMPS[3],
        EDGE_CASE_TIMESTAMPS[6],
    )
    redelivered = [(*row[:-1], rng.choice(EDGE_CASE_TIMESTAMPS)) for row in rows[:60]]
    tag_variants = [
        (*row[:9], rng.choice([[None], [""], []]), *row[10:]) for row in rows[:60]
    ]
    measure_variants = [
        (*duplicate_row[:3], rng.gauss(0, 9), *duplicate_row[4:]) for _ in range(200)
    ]
    rows += [duplicate_row] * 460 + redelivered + tag_variants + measure_variants
    return rng.sample(rows, len(rows))


def _generate_profile_rows(rng: random.Random) -> list[tuple]:
    readings = [
        rng.choices(EDGE_CASE_NUMBERS[2:], k=size) for size in (1, 2, 3, 4, 7, 500)
    ]
    rows = _rows(
        rng,
        200,
        [
            None,
            "",
            "abc",
            "abc\n",
            "abc\n\n",
            "abc\r",
            "é",
            "a-b",
            md5(b"a-b").hexdigest(),
        ],
        [None, [], [None], [1.0, None, math.nan], [1.0, math.nan, 2.0], *readings],
        [
            None,
            "",
            "101",
            "-0",
            "-0b_1_0",
            " +11\n",
            "1__0",
            "_1",
            "1_",
            "0b",
            "102",
            "1" * 64,
        ]
        + ["1" * 65, "-" + "10" * 200, "0" * 70],
        [
            None,
            b"",
            b"\xef\xbb\xbfa\0",
            b"\xc3\xa9",
            b"\xc3",
            b"\xc0\x80",
            b"\xed\xa0\x80",
        ],
        [None, Decimal(0), Decimal("-9999999999.99")],
        [None, 0, 3],
        EDGE_CASE_NUMBERS,
        [None, False, True, True],
        [None, (None, None), (1.0, math.nan)],
        [None, date(1970, 1, 1)],
        EDGE_CASE_TIMESTAMPS,
    )
    return [(key, *row) for key, row in enumerate(rows)]


def _generate_queue_and_serving_tables(rng: random.Random) -> dict[str, list[tuple]]:
    noon = datetime(2024, 12, 31, 12)
    # Covers an earlier name committed a microsecond later, tied commits and a glob-like name.
    markers = [
        ("item_features", "a [1]%20:é", "e", noon + timedelta(microseconds=1)),
        ("item_features", "b", "e", noon),
        ("item_features", "c", "e", noon - timedelta(hours=2)),
        ("item_features", "d", "", noon + timedelta(hours=1)),
        ("item_features", "empty", "e", noon - timedelta(hours=1)),
        ("regional_features", "_a", "e", noon),
        ("regional_features", "_b", "e", noon),
        ("Item_Features", "a", "e", noon - timedelta(hours=3)),
        ("emptied", "a", "e", noon),
        ("emptied", "empty", "e", noon + timedelta(hours=2)),
        ("borrower", "a", "e", noon + timedelta(hours=3)),
        ("pending", "a", None, noon),
    ]
    listing = [(f"queues/{q}/{s}/_SUCCESS", etag, time) for q, s, etag, time in markers]
    listing += [
        (f"queues/item_features/{suffix}", "e", noon + timedelta(hours=4))
        for suffix in (
            "",
            "_SUCCESS",
            "/_SUCCESS",
            "d/_SUCCESS.tmp",
            "d/x/_SUCCESS",
            "d/_SUCCESS\n",
        )
    ]
    feature_values = ([-1.5, 0.0], [0, 1], [math.nan, 2.0], [0, 1])
    snapshot_rows = [
        (queue, snapshot, *row)
        for queue, snapshot, *_ in markers
        if snapshot != "empty"
        for row in _rows(rng, 40, [None, 1, 1, 1, 2, 3, 4], [0, 1, 7], *feature_values)
    ]
    pointers = [
        ("item_features", "item_features_a", "Item_Features_A"),
        ("borrower", "Item_Features_A", "item_features_a"),
        ("regional_features", "regional_features_a", "regional_features_a"),
        ("emptied", None, "../odd name"),
        ("pending", "", "no_rows"),
        ("idle", "no_rows", ""),
    ]
    table_names = {name for row in pointers for name in row if name is not None} - {
        "no_rows"
    }
    serving_rows = [
        (
            name,
            item,
            month,
            *_rows(rng, 1, *([None, *values] for values in feature_values))[0],
        )
        for name in sorted(table_names)
        for item in (1, 2, 5)
        for month in (0, 1, 12)
    ]
    snapshot_rows += [
        ("item_features", "b", item, 1, 0.0, 0, 2.0, 1) for item in range(200)
    ]
    serving_rows += [
        ("item_features_a", item, 1, item / 8, 0, 2.0, 1) for item in range(10, 300)
    ]
    return {
        "snapshot_rows": snapshot_rows,
        "queue_objects": listing,
        "table_pointers": pointers,
        "serving_rows": serving_rows
        + [("item_features_a", 9, 9, None, None, None, None)],
    }


def _bucket(rng: random.Random) -> dict[str, list[tuple]]:
    start = datetime(2024, 3, 9, 20)
    run_times = [
        start + timedelta(minutes=30 * step) for step in rng.sample(range(900), 450)
    ]
    prefixes = [
        f"queues/long/{run_time:%Y%m%d-%H%M%S}.parquet" for run_time in run_times
    ]
    prefixes += [
        f"queues/Long/{run_time:%Y%m%d-%H%M%S}.parquet" for run_time in run_times[:5]
    ]
    prefixes += [
        f"queues/long/{name}.parquet"
        for name in (
            "20240230-003000",
            "20240320-243000",
            "20240320-003060",
            "2024032-0003000",
        )
    ]
    keys = [
        f"{prefix}/{file}"
        for prefix in prefixes
        for file in ("_SUCCESS", "part", "x/_SUCCESS")
    ]
    keys += [f"queues/long/failed-{i}/part" for i in range(200)]
    keys += [f"{prefixes[1]}/part-{i}" for i in range(500)]
    keys += [
        "",
        "/",
        "top",
        "queues/file",
        "queues/bare/",
        "queues//s/_SUCCESS",
        "queues/q//x",
    ]
    keys += [
        "queues/failed/s/part",
        "queues_old/q/s/_SUCCESS",
        "exports/a",
        "exports/a/b",
    ]
    keys += [
        "exports/../up",
        "exports/./here",
        "exports/" + "é" * 128,
        "exports/" + "x" * 255,
    ]
    keys += [
        "exports/.hid/_a b%20[1]:*.gz",
        "exports/é",
        "exports/e\u0301",
        "exports/new\nline",
    ]
    offsets = [
        timedelta(minutes=20 * step, microseconds=step % 2) for step in range(900)
    ]
    metadata_values = (
        [None, "", *"e" * 8],
        [start + offset for offset in offsets],
        [0, 1, 2**20, 2**40],
    )
    delete_keys = rng.sample(keys, 90) + keys[-20:] * 2
    delete_keys += [
        None,
        prefixes[0],
        "queues/long/gone",
        "queues/../top",
        "/queues/file",
        "QUEUES/file",
    ]
    return {
        "bucket_objects": [(key, *_rows(rng, 1, *metadata_values)[0]) for key in keys],
        "delete_requests": [
            (key, rng.choice(EDGE_CASE_TIMESTAMPS)) for key in delete_keys
        ],
    }


def _generate_http_tables(rng: random.Random) -> dict[str, list[tuple]]:
    hosts = [
        "https://a.invalid/",
        "HTTP://A.invalid:1/",
        "https://É.invalid?",
        "ftp://b.invalid/",
    ]
    bodies = JSON_LINES + [None, b"\xff{}", b"null\n", b"\n".join(JSON_LINES) + b"\n"]
    urls = [f"{rng.choice(hosts)}{i}" for i in range(3 * len(bodies))]
    responses = [(url, 1, 200, 500, body) for url, body in zip(urls, bodies)]
    statuses = [None, 200, 200, 201, 404, 408, 429, 500, 599, 600]
    waits_ms = [None, 0, 20, 20, 501]
    responses += [
        (url, attempt, *_rows(rng, 1, statuses, waits_ms, bodies)[0])
        for url in urls[len(bodies) :]
        for attempt in rng.sample([1, 2, 3, 4], 3)
    ]
    unsafe_paths = [
        "../up",
        "/root-level",
        "a//b",
        "./c",
        "d/",
        "dir",
        "dir/in",
        "shared",
        "shared",
    ]
    requests = [(key, url, None) for key, url in enumerate(urls)]
    requests += [(None, url, f"f é/{i}.gz") for i, url in enumerate(urls)]
    requests += _rows(
        rng,
        120,
        [None, 1, 2, 999],
        [None, "", *urls, *urls[:1] * 50],
        ["", *unsafe_paths],
    )
    requests += [(2, urls[0], "shared")] * 200
    requests += [(3, None, None), (3, None, "no-url")]
    requests += [
        (3, url, name) for url in urls[::7] for name in ("x" * 300, "nul\0/name")
    ]
    return {
        "fetch_requests": [(i, *request) for i, request in enumerate(requests)],
        "http_replies": responses,
    }
