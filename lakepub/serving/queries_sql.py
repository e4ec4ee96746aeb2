"""Independent DuckDB SQL reference implementations of this package's queries, used in tests."""

from lakepub.functions.queries_sql import END_MONTH
from lakepub.storage.queries_sql import QUEUE_COMMITS

VALUE_COLUMNS = "duration_hours, prior_count, running_min, has_kind"
FEATURE_COLUMNS = f"item_key, end_month, {VALUE_COLUMNS}"


def build_dedup_sql(source_sql: str, keys: str = "item_key, end_month") -> str:
    """Build SQL that drops null item keys and deduplicates by ``keys``, as a table load does."""
    return f"""
    SELECT * FROM ({source_sql})
    WHERE item_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY {keys}
        ORDER BY prior_count DESC, duration_hours DESC, running_min DESC, has_kind DESC,
            end_month DESC
    ) = 1
    """


def build_pointers_sql(aliases_sql: str) -> str:
    """Build SQL that resolves the ``live`` and ``standby`` tables of the selected aliases."""
    return f"""
    SELECT table_alias, coalesce(live_table, table_alias) AS live,
        coalesce(standby_table, table_alias) AS standby
    FROM ({aliases_sql}) aliases(table_alias) LEFT JOIN table_pointers USING (table_alias)
    """


NEWEST_COMMITS = (
    f"SELECT queue_name, snapshot_name FROM ({QUEUE_COMMITS}) WHERE recency = 1"
)
NEWEST_ROWS = (
    f"FROM snapshot_rows JOIN ({NEWEST_COMMITS}) USING (queue_name, snapshot_name)"
)
NEWEST_DEDUPED_ROWS = build_dedup_sql(NEWEST_ROWS, "queue_name, item_key, end_month")

MAIN_POINTER = build_pointers_sql("SELECT 'item_features'")
MAIN_IS_COMMITTED = (
    f"EXISTS (FROM ({NEWEST_COMMITS}) WHERE queue_name = 'item_features')"
)
MAIN_LIVE_ROWS = f"""
SELECT {FEATURE_COLUMNS} FROM serving_rows WHERE table_name = (SELECT live FROM ({MAIN_POINTER}))
"""

NEWEST_SNAPSHOT = f"""
SELECT {FEATURE_COLUMNS} FROM ({NEWEST_ROWS}) WHERE queue_name = 'item_features'
"""
MAIN_DEDUPED_ROWS = build_dedup_sql(NEWEST_SNAPSHOT)

TABLES_AFTER_PUBLISH = f"""
WITH pointer AS ({MAIN_POINTER})
SELECT (SELECT standby FROM pointer) AS table_name, true AS is_live, * FROM ({MAIN_DEDUPED_ROWS})
UNION ALL
SELECT table_name, table_name = live AND NOT {MAIN_IS_COMMITTED}, {FEATURE_COLUMNS}
FROM serving_rows JOIN pointer ON table_name IN (live, standby)
WHERE table_name <> standby OR NOT {MAIN_IS_COMMITTED}
"""

_ALL_ALIASES = (
    "SELECT table_alias FROM table_pointers UNION SELECT queue_name FROM snapshot_rows"
)

PUBLISH_OUTCOMES = f"""
WITH pointers AS (
    {build_pointers_sql(_ALL_ALIASES)}
), sized AS (
    SELECT *,
        (SELECT count(*) FROM serving_rows WHERE table_name = live) AS live_before,
        (SELECT count(*) FROM serving_rows WHERE table_name = standby) AS standby_before,
        (SELECT count(*) FROM ({NEWEST_DEDUPED_ROWS}) w WHERE w.queue_name = table_alias) AS loaded,
        (SELECT count(*) FROM ({NEWEST_ROWS}) r WHERE r.queue_name = table_alias
            AND item_key IS NULL) AS rejected_rows,
        snapshot_name IS NULL AS idle
    FROM pointers LEFT JOIN ({NEWEST_COMMITS}) ON queue_name = table_alias
)
SELECT table_alias,
    CASE WHEN idle THEN 'no_snapshot' WHEN live = standby THEN 'in_place' ELSE 'swapped' END
        AS outcome,
    snapshot_name, if(idle, live, standby) AS live_table, if(idle, standby, live) AS standby_table,
    if(idle, live_before, loaded) AS live_rows,
    CASE WHEN idle THEN standby_before WHEN live = standby THEN loaded ELSE live_before END
        AS standby_rows,
    rejected_rows
FROM sized
"""

POINTERS_BEFORE_AND_AFTER_ROLLBACK = f"""
WITH published AS (
    SELECT table_alias, outcome = 'swapped' AND standby_rows > 0 AS undone,
        if(outcome = 'swapped', new.live_table, old.live_table) AS live_table,
        if(outcome = 'swapped', new.standby_table, old.standby_table) AS standby_table,
        live_rows, standby_rows
    FROM table_pointers old JOIN ({PUBLISH_OUTCOMES}) new USING (table_alias)
)
SELECT 'published' AS phase, * EXCLUDE (undone) FROM published
UNION ALL
SELECT 'rolled_back', * EXCLUDE (undone) FROM published WHERE NOT undone
UNION ALL
SELECT 'rolled_back', table_alias, standby_table, live_table, standby_rows, live_rows
FROM published WHERE undone
"""

TWO_KEY_LAYOUTS = f"""
SELECT 'by_month' AS table_alias, * FROM ({MAIN_DEDUPED_ROWS})
UNION ALL
SELECT 'by_kind', * FROM ({build_dedup_sql(NEWEST_SNAPSHOT, "item_key, has_kind")})
"""

RELOADED_REGIONAL_TABLE = f"""
SELECT {FEATURE_COLUMNS} FROM ({NEWEST_DEDUPED_ROWS}) WHERE queue_name = 'regional_features'
UNION ALL
SELECT {FEATURE_COLUMNS} FROM serving_rows
WHERE table_name = 'regional_features_a'
    AND NOT EXISTS (FROM ({NEWEST_COMMITS}) WHERE queue_name = 'regional_features')
"""

UPSERTED_TABLE = f"""
WITH stored AS (SELECT {FEATURE_COLUMNS} FROM serving_rows WHERE table_name = 'item_features_a'),
    incoming AS ({MAIN_DEDUPED_ROWS})
SELECT incoming.*, if(stored.item_key IS NULL, 'inserted', 'replaced') AS origin
FROM incoming LEFT JOIN stored USING (item_key, end_month)
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN incoming USING (item_key, end_month)
"""

ACTIVE_ITEMS = "SELECT * FROM item_profiles WHERE is_active"

_READ_ALIASES = """
SELECT table_alias FROM table_pointers UNION SELECT 'trial_features' UNION SELECT 'unknown_features'
"""

ROWS_BY_ALIAS_AND_ROLE = f"""
SELECT table_alias, table_role, table_name, {FEATURE_COLUMNS}
FROM (UNPIVOT ({build_pointers_sql(_READ_ALIASES)}) ON live, standby INTO NAME table_role VALUE table_name)
JOIN serving_rows USING (table_name)
"""

ROWS_AFTER_ROLLBACK = f"""
WITH decided AS (
    SELECT *, (live_table <> standby_table
        AND standby_table IN (SELECT table_name FROM serving_rows)) IS TRUE AS rolled_back
    FROM table_pointers
)
SELECT table_alias, table_name AS live_table, rolled_back, {FEATURE_COLUMNS}
FROM decided JOIN serving_rows
    ON table_name = if(rolled_back, standby_table, coalesce(live_table, table_alias))
"""

PENDING_CHANGES = f"""
SELECT item_key, end_month, n.duration_hours, n.prior_count, n.running_min, n.has_kind,
    CASE WHEN o.item_key IS NULL THEN 'insert' WHEN n.item_key IS NULL THEN 'delete'
        ELSE 'update' END AS change_type
FROM ({MAIN_LIVE_ROWS}) o FULL JOIN ({MAIN_DEDUPED_ROWS}) n USING (item_key, end_month)
WHERE {MAIN_IS_COMMITTED} AND (
    n.item_key IS NULL OR n.duration_hours IS DISTINCT FROM o.duration_hours
    OR n.prior_count IS DISTINCT FROM o.prior_count OR n.running_min IS DISTINCT FROM o.running_min
    OR n.has_kind IS DISTINCT FROM o.has_kind
)
"""

RECORDS_WITH_LIVE_FEATURES = f"""
SELECT row_id, item_key, end_month, coalesce(duration_hours, 0) AS duration_hours,
    coalesce(prior_count, 0) AS prior_count, coalesce(running_min, 0) AS running_min,
    coalesce(has_kind, 0) AS has_kind, live.item_key IS NOT NULL AS is_found
FROM (SELECT row_id, item_key, {END_MONTH} AS end_month FROM lake_records)
LEFT JOIN ({MAIN_LIVE_ROWS}) live USING (item_key, end_month)
"""
