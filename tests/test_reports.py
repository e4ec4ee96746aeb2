"""Test each report on small inputs against manually computed results."""

from datetime import date, datetime, timedelta
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from lakepub.fetch.queries import fetch_health_by_host
from lakepub.plans.profiles import find_key_collisions
from lakepub.reports import lake as lake_reports
from lakepub.reports import queries
from lakepub.runtime import create_local_dataframe
from tests.awkward import write_edge_case_tables
from tests.builders import write_lake
from tests.compare import assert_rows_equal


def at(hour, minute=0):
    return datetime(2024, 1, 1) + timedelta(hours=hour, minutes=minute)


def run(hour):
    return f"20240101-0{hour}3000.parquet"


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Write the input tables for the reports.

    Runs 0 and 1 commit in the same hour, 2 fails, 3 is missing, 4 commits and 5 fails.
    """
    return write_edge_case_tables(
        tmp_path_factory.mktemp("by-hand"),
        bucket_objects=[
            (f"queues/q/{run(0)}/_SUCCESS", "e", at(1, 10), 0),
            (f"queues/q/{run(1)}/_SUCCESS", "e", at(1, 40), 0),
            (f"queues/q/{run(2)}/_SUCCESS", "", at(2, 40), 0),
            (f"queues/q/{run(2)}/part", "e", at(2, 35), 7),
            (f"queues/q/{run(4)}/_SUCCESS", "e", at(5), 0),
            (f"queues/idle/{run(5)}/part", "e", at(6), 2**20),
        ],
        queue_objects=[(f"queues/q/{n}/_SUCCESS", "e", at(n)) for n in (1, 2, 3, 4)],
        snapshot_rows=[
            ("q", "1", 7, 1, 1.0, 0, 0.0, 1),
            ("q", "1", 7, 1, 2.0, 0, 0.0, 1),
            ("q", "1", None, 1, 1.0, 0, 0.0, 1),
            *[("q", "2", 7, 1, 2.0, 0, 0.0, 1)] * 2,
            ("q", "4", 7, 1, 2.0, 0, 0.0, 1),
            ("q", "5", 7, 1, 9.0, 0, 0.0, 1),
        ],
        table_pointers=[("items", "a", "b"), ("single", "a", "a")],
        serving_rows=[
            *(("a", key, 1, float(key), 1, None, 1) for key in (1, 2, 3, 4)),
            *(("b", key, 1, float(key), 1, 5.0, 0) for key in (3, 4)),
        ],
        fetch_requests=[
            (n, 1, url, None)
            for n, url in enumerate(
                [None, *(f"https://A.invalid/{n}" for n in (1, 1, 2, 3, 4))]
            )
        ],
        http_replies=[
            (f"https://A.invalid/{n}", 1, status, latency, b"")
            for n, status, latency in ((1, 200, 500), (2, 200, 501), (3, 404, 9))
        ],
    )


EXPECTED = {
    queries.latest_per_queue: [("q", run(4), at(5), 3600), ("idle", None, None, None)],
    queries.missed_runs: [("q", at(2), at(3), 2)],
    queries.abandoned_snapshots: [
        ("q", run(2), 2, 7, at(2, 40), True),
        ("idle", run(5), 1, 2**20, at(6), False),
    ],
    queries.snapshot_pickup: [
        ("q", run(0), at(1, 10), None, None),
        ("q", run(1), at(1, 40), at(2), at(5)),
        ("q", run(4), at(5), at(5), None),
    ],
    queries.storage_by_folder: [
        ("", 0, 6, 2**20 + 7, 1, at(6)),
        ("queues/", 1, 6, 2**20 + 7, 1, at(6)),
        ("queues/q/", 2, 5, 7, 1, at(5)),
        ("queues/idle/", 2, 1, 2**20, 0, at(6)),
        (f"queues/idle/{run(5)}/", 3, 1, 2**20, 0, at(6)),
        (f"queues/q/{run(0)}/", 3, 1, 0, 0, at(1, 10)),
        (f"queues/q/{run(1)}/", 3, 1, 0, 0, at(1, 40)),
        (f"queues/q/{run(2)}/", 3, 2, 7, 1, at(2, 40)),
        (f"queues/q/{run(4)}/", 3, 1, 0, 0, at(5)),
    ],
    queries.audit_snapshots: [
        ("q", "1", True, 3, 1, 1, 1),
        ("q", "2", True, 2, 0, 1, 0),
        ("q", "3", True, 0, 0, 0, 0),
        ("q", "4", True, 1, 0, 1, 0),
        ("q", "5", False, 1, 0, 1, 0),
    ],
    queries.feature_history: [
        ("q", "1", 7, 1, 2.0, 0, 0.0, 1, at(1), at(3)),
        ("q", "4", 7, 1, 2.0, 0, 0.0, 1, at(4), None),
    ],
    queries.feature_drift: [
        ("items", "duration_hours", 4, 2, 2.5, 3.5, 0.5),
        ("items", "prior_count", 4, 2, 1.0, 1.0, 0.0),
        ("items", "running_min", 0, 2, None, 5.0, None),
        ("items", "has_kind", 4, 2, 1.0, 0.0, 1.0),
    ],
    fetch_health_by_host: [
        ("", 1, 0, 1, 0, 0, None),
        ("a.invalid", 5, 1, 1, 1, 2, 501),
    ],
}


@pytest.mark.parametrize("query", EXPECTED)
def test_report_returns_expected_rows(spark, tables, query):
    assert_rows_equal(query(spark, tables), EXPECTED[query])


def test_funnel_attributes_row_to_first_failed_rule(spark, tmp_path):
    overrides = [
        {},
        {},
        {"entity_id": 2},
        {"tags": [None], "deleted": 1},
        {"tier": "D", "row_id": None},
    ]
    write_lake(
        spark,
        tmp_path / "lake_records.parquet",
        *overrides,
        {"score_text": "100", "entity_id": None},
    )
    assert_rows_equal(
        queries.filter_funnel(spark, str(tmp_path)),
        [
            ("kept", 3, 2),
            ("tags", 1, 1),
            ("deleted", 0, 0),
            ("tier", 1, 1),
            ("row_id", 0, 0),
            ("score", 1, 0),
        ],
    )


def test_late_arrivals_counts_runs_after_ended_at_through_landed_at(spark, tmp_path):
    timestamps = [
        (at(0, 30), at(1, 29)),
        (at(0, 29), at(0, 30)),
        (at(5), at(1)),
        (at(0), at(3)),
        (at(0), None),
    ]
    overrides = (
        {"ended_at": ended, "landed_at": landed} for ended, landed in timestamps
    )
    write_lake(spark, tmp_path / "lake_records.parquet", *overrides)
    assert_rows_equal(
        queries.late_arrivals(spark, str(tmp_path)), [(date(2024, 1, 1), 4, 2, 3, 3)]
    )


def test_profile_and_presence_patterns_distinguish_null_from_empty(spark, tmp_path):
    measures = [None, 0.0, -0.0, float("nan"), 2.0]
    write_lake(
        spark, tmp_path / "lake_records.parquet", *({"measure": m} for m in measures)
    )
    profile_df = queries.lake_column_profile(spark, str(tmp_path))
    assert_rows_equal(
        profile_df.filter("column_name IN ('measure', 'tags', 'payload')"),
        [("measure", 1, 2, 2, 3), ("tags", 0, 5, 0, 1), ("payload", 5, 0, 0, 0)],
    )
    patterns_df = queries.presence_patterns(spark, str(tmp_path))
    assert_rows_equal(
        patterns_df, [("1110111000", "952", 3), ("1111111000", "1016", 2)]
    )


def test_presence_patterns_support_more_than_64_columns(spark):
    df = spark.range(1).select(*(F.lit(1).alias(f"c{n}") for n in range(70)))
    assert_rows_equal(
        lake_reports.count_presence_patterns(df, df.columns),
        [("1" * 70, str(2**70 - 1), 1)],
    )


def test_detects_collision_between_plain_and_hashed_keys(spark):
    hashed_key = md5(b"a b").hexdigest()
    refs = ["a b", hashed_key, "x", "x", "X", None, None]
    profiles_df = create_local_dataframe(
        spark, enumerate(refs), "item_key bigint, external_ref string"
    )
    assert_rows_equal(
        find_key_collisions(profiles_df), [(hashed_key, 2, 2, 0, 1), ("x", 2, 1, 2, 3)]
    )
