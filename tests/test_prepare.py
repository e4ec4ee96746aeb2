"""Test the prepare job, its data sources and its physical plan."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from lakepub.errors import InvalidJobError, SchemaMismatchError
from lakepub.operators.records import RecordSchema
from lakepub.plans.features import compute_entity_features
from lakepub.plans.prepare import run_prepare
from lakepub.runtime import create_local_dataframe
from lakepub.sources.cache import KeyedCache, read_cleansed, read_cohort, refresh_cache
from lakepub.sources.cohort import CohortRules
from lakepub.sources.lake import read_mixed_schema_lake
from lakepub.sources.tables import load_cohort
from lakepub.storage.queue import SnapshotQueue
from tests.builders import make_lake_df, get_physical_plan, write_lake
from tests.compare import assert_rows_equal

RUN_TIME = datetime(2024, 6, 1, 0, 30)
MARCH = datetime(2024, 3, 1)
SECOND = timedelta(seconds=1)
at = datetime.fromisoformat

WORKED_EXAMPLE_COLUMNS = (
    "row_id entity_id item_key measure kind score_text tier started_at ended_at"
)
WORKED_EXAMPLE = [
    (
        1,
        1,
        10,
        None,
        "click",
        "pinned",
        "A",
        at("2024-01-31 23:00"),
        at("2024-02-01 00:30"),
    ),
    (2, 1, None, -2, "view", "150", "B", MARCH + SECOND * 0.9, MARCH + SECOND * 1.1),
    (3, 1, 12, 5, "error", "150", "C", None, None),
    (4, 1, 13, 5, "", "100.5", "A", None, at("2024-04-01 08:00")),
    (5, 1, 14, -9, "click", "pinned", "D", None, None),
    (None, 1, 15, -8, "click", "pinned", "A", None, None),
    (7, 2, 20, 3, None, "pinned", "A", at("2024-05-01 12:00"), at("2024-05-01 10:00")),
    (8, 2, 21, 1, None, "150", "A", None, None),
    (9, 2, 22, 2, "click", "100", "A", None, None),
    (10, 2, 23, 2.5, "click", "n/a", "A", None, None),
    (11, None, 30, 7, "purchase", "pinned", "B", at("2024-06-01"), None),
]


def test_worked_example(spark, tmp_path):
    records = [dict(zip(WORKED_EXAMPLE_COLUMNS.split(), row)) for row in WORKED_EXAMPLE]
    queue = SnapshotQueue(spark, str(tmp_path / "queue"))
    run_prepare(
        spark,
        "features",
        write_lake(spark, tmp_path / "lake", *records),
        queue,
        RUN_TIME,
    )
    assert_rows_equal(
        queue.read(),
        [
            (10, 2, 1.5, 0, 0.0, 1),
            (None, 3, 1 / 3600, 1, -2.0, 1),
            (13, 4, 0.0, 2, -2.0, 0),
            (20, 5, -2.0, 3, 1.0, 0),
            (30, 0, 0.0, 0, 7.0, 1),
        ],
    )


def test_snapshot_name_uses_utc_and_rerun_overwrites_snapshot(spark, tmp_path):
    queue = SnapshotQueue(spark, str(tmp_path / "queue"))
    local_time = datetime(2024, 5, 31, 20, 30, tzinfo=timezone(timedelta(hours=-4)))
    for item_key, run_time in ((1, local_time), (2, RUN_TIME)):
        lake_path = write_lake(
            spark, tmp_path / f"lake-{item_key}", {"item_key": item_key}
        )
        run_prepare(spark, "features", lake_path, queue, run_time)
    assert [commit.snapshot_name for commit in queue.commits()] == [
        "20240601-003000.parquet"
    ]
    assert_rows_equal(queue.read().select("item_key"), [(2,)])


@pytest.mark.parametrize("name", [None, "", " "])
def test_job_without_a_name_writes_nothing(spark, tmp_path, name):
    with pytest.raises(InvalidJobError):
        run_prepare(
            spark,
            name,
            "lake",
            f"{tmp_path}/queue",
            RUN_TIME,
            cache_path=f"{tmp_path}/cache",
        )
    assert not list(tmp_path.iterdir())


def test_lake_with_missing_or_mistyped_columns_is_rejected(spark, tmp_path):
    lake_df = make_lake_df(spark, {})
    mistyped_df = lake_df.withColumn("deleted", F.lit("0"))
    for name, invalid_df in {
        "missing": lake_df.drop("tier"),
        "mistyped": mistyped_df,
    }.items():
        invalid_df.write.parquet(f"{tmp_path}/{name}")
        with pytest.raises(SchemaMismatchError):
            run_prepare(
                spark, "features", f"{tmp_path}/{name}", f"{tmp_path}/queue", RUN_TIME
            )
    assert not (tmp_path / "queue").exists()


def test_cache_is_populated_once_and_changes_only_on_refresh(spark, tmp_path):
    lake_path = write_lake(spark, tmp_path / "lake", {"tags": ["x"]})
    cache_path = f"{tmp_path}/cache"
    assert read_cleansed(spark, lake_path, cache_path).count() == 1
    write_lake(spark, tmp_path / "lake", {"row_id": 2})
    assert (
        read_cleansed(spark, lake_path, cache_path, CohortRules(blocked_tag="x"))
        .first()
        .row_id
        == 1
    )
    refresh_cache(spark, lake_path, cache_path)
    assert_rows_equal(
        read_cleansed(spark, lake_path, cache_path), read_cleansed(spark, lake_path)
    )


def test_plain_parquet_cache_requires_success_marker(spark, tmp_path):
    lake_path = write_lake(spark, tmp_path / "lake", {"row_id": 1})
    cache_path = write_lake(spark, tmp_path / "cache", {"row_id": 2})
    assert read_cleansed(spark, lake_path, cache_path).first().row_id == 2
    (tmp_path / "cache/_SUCCESS").unlink()
    assert_rows_equal(
        read_cleansed(spark, lake_path, cache_path).select("row_id"), [(1,)]
    )


def test_cohort_rules_are_configurable(spark, tmp_path):
    lake_path = write_lake(
        spark, tmp_path / "lake", {"tier": "A"}, {"tier": "D", "kind": "share"}
    )
    rules = CohortRules(tiers=["D"], kind_groups={"social": ["share"]})
    cohort_df = read_cohort(spark, lake_path, rules=rules)
    assert_rows_equal(cohort_df.select("tier", "kind_group"), [("D", "social")])


def test_keyed_cache_merge_keeps_latest_record_by_landed_at(spark, tmp_path):
    cache = KeyedCache(spark, str(tmp_path))
    for day, deleted, expected_count in (
        (2, 0, 1),
        (3, 1, 0),
        (1, 0, 0),
        (4, 0, 1),
        (3, 1, 1),
    ):
        cache.merge(
            make_lake_df(
                spark, {"landed_at": datetime(2024, 1, day), "deleted": deleted}
            )
        )
        assert cache.read().count() == expected_count
    assert "Exchange" not in get_physical_plan(
        cache.read()
    ) and "payload" not in get_physical_plan(cache.read())


def test_mixed_schema_files_are_conformed_to_target_schema(spark, tmp_path):
    create_local_dataframe(spark, [(1, "gone")], "id int, old string").write.parquet(
        f"{tmp_path}/year=1"
    )
    create_local_dataframe(
        spark, [("new", 2**40)], "kind string, id bigint"
    ).write.parquet(f"{tmp_path}/b/c")
    schema = RecordSchema({"id": "bigint", "kind": "string"}, {"kind": "unknown"})
    assert_rows_equal(
        read_mixed_schema_lake(spark, str(tmp_path), schema),
        [(1, "unknown"), (2**40, "new")],
    )


def test_features_use_one_shuffle_with_filter_pushdown_and_column_pruning(
    spark, sample_dir
):
    plan = get_physical_plan(compute_entity_features(load_cohort(spark, sample_dir)))
    assert (
        plan.count(") Exchange") == plan.count(") Sort") == plan.count(") Window") == 1
    )
    assert "EqualTo(deleted,0)" in plan and "In(tier, [A,B,C])" in plan
    assert "payload" not in plan and "Python" not in plan


def test_hot_entity_totals_use_column_pruned_scan(spark, sample_dir, as_if_large):
    skewed_df = load_cohort(spark, sample_dir).withColumn("entity_id", F.hash("tier"))
    plan = get_physical_plan(compute_entity_features(skewed_df))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert sorted("started_at" in scan for scan in scans) == [False, True]
