"""Independent DuckDB SQL reference implementations for testing this package's queries."""

from lakepub.functions.queries_sql import DURATION_HOURS, DURATION_SECONDS
from lakepub.serving.queries_sql import FEATURE_COLUMNS, NEWEST_DEDUPED_ROWS
from lakepub.sources.queries_sql import COHORT

ENTITY_STATES = f"""
SELECT entity_id, count(*) AS row_count, count(item_key) AS item_count,
    coalesce(min(measure), 0) AS min_measure, max(started_at) AS last_started_at
FROM ({COHORT})
GROUP BY entity_id
"""

LATEST_PER_ITEM = f"""
SELECT entity_id, item_key, landed_at, row_id, {DURATION_HOURS} AS duration_hours, measure
FROM ({COHORT})
WHERE entity_id IS NOT NULL AND item_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY entity_id, item_key
    ORDER BY landed_at DESC NULLS LAST, row_id DESC, duration_hours DESC, measure DESC NULLS LAST
) = 1
"""

DISTINCT_VERSIONS = """
SELECT DISTINCT * EXCLUDE (landed_at) FROM lake_records WHERE row_id IS NOT NULL
"""

HOURLY_ACTIVITY = f"""
SELECT date_trunc('hour', started_at) AS hour_start, kind_group, count(*) AS row_count,
    sum(coalesce({DURATION_SECONDS}, 0))::BIGINT AS total_seconds
FROM ({COHORT})
WHERE started_at IS NOT NULL
GROUP BY ALL
"""

LATEST_ROWS_BY_ALIAS = f"""
SELECT queue_name AS table_alias, snapshot_name, {FEATURE_COLUMNS} FROM ({NEWEST_DEDUPED_ROWS})
"""
