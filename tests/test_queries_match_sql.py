"""Check each built-in query with a SQL equivalent against DuckDB's result on the same tables."""

import re
from unittest.mock import patch

import pytest

from lakepub.fetch import queries as fetch
from lakepub.fetch import queries_sql as fetch_sql
from lakepub.functions import queries as functions
from lakepub.functions import queries_sql as functions_sql
from lakepub.operators import queries as operators
from lakepub.operators import queries_sql as operators_sql
from lakepub.operators import skew
from lakepub.plans import queries as plans
from lakepub.plans import queries_sql as plans_sql
from lakepub.reports import queries as reports
from lakepub.reports import queries_sql as reports_sql
from lakepub.serving import queries as serving
from lakepub.serving import queries_sql as serving_sql
from lakepub.sources import queries as sources
from lakepub.sources import queries_sql as sources_sql
from lakepub.storage import queries as storage
from lakepub.storage import queries_sql as storage_sql
from lakepub.streaming import queries as streaming
from lakepub.streaming import queries_sql as streaming_sql
from tests.awkward import write_edge_case_tables
from tests.builders import get_physical_plan
from tests.compare import assert_matches_sql

SLOW_OPERATOR_PATTERN = re.compile("CartesianProduct|NestedLoopJoin|BatchEvalPython")

SQL_BY_QUERY = {
    plans.entity_features: plans_sql.FEATURES,
    plans.prepare_feature_snapshot: plans_sql.FEATURES,
    plans.write_snapshot: plans_sql.TIME_FEATURES,
    plans.lake_to_serving: plans_sql.SERVED_FEATURES,
    plans.scheduled_cycles: plans_sql.LAST_TWO_CYCLES,
    plans.incremental_feature_refresh: plans_sql.REFRESHED_FEATURES,
    plans.time_features: plans_sql.TIME_FEATURES,
    plans.entity_history_by_time: plans_sql.HISTORY_BY_TIME,
    plans.entity_medians: plans_sql.ENTITY_MEDIANS,
    plans.entity_running_median: plans_sql.PRIOR_MEDIANS,
    plans.publish_profile_features: plans_sql.PROFILE_FEATURES,
    plans.key_collisions: plans_sql.KEY_COLLISIONS,
    sources.scan_parquet: sources_sql.RAW_RECORDS,
    sources.cleanse_source: sources_sql.CLEANSED_RECORDS,
    sources.scan_cached_source: sources_sql.CLEANSED_RECORDS,
    sources.refresh_source_cache: sources_sql.CLEANSED_RECORDS,
    sources.select_cohort: sources_sql.COHORT,
    sources.merge_into_cache: sources_sql.CLEANSED_LATEST_DELIVERIES,
    serving.scan_latest_snapshot: serving_sql.NEWEST_SNAPSHOT,
    serving.publish_blue_green: serving_sql.TABLES_AFTER_PUBLISH,
    serving.publish_all_aliases: serving_sql.PUBLISH_OUTCOMES,
    serving.publish_two_key_layouts: serving_sql.TWO_KEY_LAYOUTS,
    serving.load_latest_snapshot: serving_sql.RELOADED_REGIONAL_TABLE,
    serving.load_truncate_append: serving_sql.ACTIVE_ITEMS,
    serving.load_overwrite: serving_sql.ACTIVE_ITEMS,
    serving.upsert_snapshot: serving_sql.UPSERTED_TABLE,
    serving.read_published: serving_sql.ROWS_BY_ALIAS_AND_ROLE,
    serving.rollback_publish: serving_sql.ROWS_AFTER_ROLLBACK,
    serving.snapshot_changes: serving_sql.PENDING_CHANGES,
    serving.serving_lookup: serving_sql.RECORDS_WITH_LIVE_FEATURES,
    storage.committed_snapshots: storage_sql.BUCKET_COMMITS,
    storage.plan_snapshot_expiry: storage_sql.EXPIRED_OBJECTS,
    fetch.fetch_files: fetch_sql.DOWNLOAD_RESULTS,
    fetch.fetch_with_retries: fetch_sql.RESULTS_AFTER_RETRIES,
    fetch.fetch_health_by_host: fetch_sql.HEALTH_BY_HOST,
    operators.exclude_tagged: operators_sql.NON_BLOCKED_RECORDS,
    operators.exclude_deleted: operators_sql.NON_DELETED_RECORDS,
    operators.filter_in: operators_sql.RECORDS_OF_ALLOWED_TIERS,
    operators.filter_not_null: operators_sql.RECORDS_WITH_IDS,
    operators.filter_tag_or_threshold: operators_sql.QUALIFYING_RECORDS,
    operators.derive_columns: operators_sql.RECORDS_WITH_DELAYS,
    operators.drop_columns: operators_sql.NARROW_RECORDS,
    operators.select_columns: operators_sql.KEYS_AND_MEASURES,
    operators.conform_to_schema: operators_sql.PRICED_ITEMS,
    operators.collapse_by_key: operators_sql.LATEST_DELIVERIES,
    operators.prior_count: operators_sql.PRIOR_COUNTS,
    operators.running_min: operators_sql.RUNNING_MINIMA,
    operators.order_by_keys: operators_sql.SORTED_KEYS,
    functions.duration_hours: functions_sql.DURATIONS,
    functions.hour_of_day: functions_sql.HOURS_OF_DAY,
    functions.month_of_year: functions_sql.END_MONTHS,
    functions.fill_default: functions_sql.FILLED_VALUES,
    functions.label_by_membership: functions_sql.KIND_GROUPS,
    functions.normalize_keys: functions_sql.NORMALIZED_KEYS,
    functions.decode_utf8: functions_sql.DECODED_NOTES,
    functions.presence_flag: functions_sql.RECORD_PRESENCE_FLAGS,
    functions.presence_flags: functions_sql.PROFILE_PRESENCE_FLAGS,
    functions.array_median: functions_sql.MEDIAN_READINGS,
    functions.bits_to_decimal: functions_sql.FLAG_VALUES,
    reports.filter_funnel: reports_sql.FILTER_FUNNEL,
    reports.lake_column_profile: reports_sql.COLUMN_PROFILE,
    reports.presence_patterns: reports_sql.PRESENCE_PATTERNS,
    reports.late_arrivals: reports_sql.LATE_ARRIVALS,
    reports.clip_duration_outliers: reports_sql.CLIPPED_DURATIONS,
    reports.latest_per_queue: reports_sql.QUEUE_STALENESS,
    reports.abandoned_snapshots: reports_sql.ABANDONED_SNAPSHOTS,
    reports.missed_runs: reports_sql.MISSED_RUNS,
    reports.snapshot_pickup: reports_sql.SNAPSHOT_LIVE_INTERVALS,
    reports.storage_by_folder: reports_sql.STORAGE_BY_FOLDER,
    reports.audit_snapshots: reports_sql.SNAPSHOT_AUDIT,
    reports.feature_history: reports_sql.FEATURE_HISTORY,
    reports.feature_drift: reports_sql.FEATURE_DRIFT,
    plans.publish_user_query: plans_sql.MONTHLY_SALES,
    serving.adopt_pointer_table: serving_sql.POINTERS_BEFORE_AND_AFTER_ROLLBACK,
    streaming.stream_cleanse_to_cache: sources_sql.CLEANSED_RECORDS,
    streaming.stream_feature_refresh: plans_sql.FEATURES_WITH_IDS,
    streaming.stream_entity_state: streaming_sql.ENTITY_STATES,
    streaming.stream_upsert_serving: streaming_sql.LATEST_PER_ITEM,
    streaming.stream_drop_redeliveries: streaming_sql.DISTINCT_VERSIONS,
    streaming.stream_hourly_activity: streaming_sql.HOURLY_ACTIVITY,
    streaming.stream_publish_on_commit: streaming_sql.LATEST_ROWS_BY_ALIAS,
}

SKEW_AWARE_QUERIES = [
    plans.entity_features,
    plans.entity_history_by_time,
    plans.entity_medians,
    plans.entity_running_median,
    plans.incremental_feature_refresh,
    serving.serving_lookup,
    storage.committed_snapshots,
    storage.plan_snapshot_expiry,
    fetch.fetch_files,
    fetch.fetch_health_by_host,
    reports.abandoned_snapshots,
    reports.missed_runs,
    reports.snapshot_pickup,
    reports.feature_history,
    reports.feature_drift,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, awkward_dir, written_plans, query):
    result = query(spark, awkward_dir)
    assert not SLOW_OPERATOR_PATTERN.search(
        "".join([*written_plans, get_physical_plan(result)])
    )
    assert_matches_sql(result, awkward_dir, SQL_BY_QUERY[query])


@pytest.mark.parametrize(
    "query",
    [plans.prepare_feature_snapshot, serving.publish_blue_green, plans.lake_to_serving],
)
def test_main_jobs_match_sql_on_sample_tables(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), sample_dir, SQL_BY_QUERY[query])


@pytest.mark.parametrize("query", SKEW_AWARE_QUERIES)
def test_skew_handling_preserves_results(
    spark, awkward_dir, as_if_large, written_plans, query
):
    with patch.object(skew, "_HotGroups", wraps=skew._HotGroups) as hot_groups_spy:
        result = query(spark, awkward_dir)
    hot_groups_spy.assert_called()
    assert not SLOW_OPERATOR_PATTERN.search(
        "".join([*written_plans, get_physical_plan(result)])
    )
    assert_matches_sql(result, awkward_dir, SQL_BY_QUERY[query])


@pytest.mark.parametrize(
    "query",
    [
        serving.publish_blue_green,
        serving.publish_two_key_layouts,
        serving.load_latest_snapshot,
        serving.upsert_snapshot,
        serving.snapshot_changes,
    ],
)
def test_query_is_noop_without_committed_snapshot(spark, tmp_path, query):
    data_dir = write_edge_case_tables(tmp_path, queue_objects=[])
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])


@pytest.mark.parametrize(
    "pointers",
    [[], [("item_features", None, "idle")], [("item_features", "idle", None)]],
)
def test_missing_table_name_defaults_to_alias(spark, tmp_path, pointers):
    data_dir = write_edge_case_tables(tmp_path, table_pointers=pointers)
    published_df = serving.publish_blue_green(spark, data_dir)
    assert_matches_sql(published_df, data_dir, serving_sql.TABLES_AFTER_PUBLISH)
