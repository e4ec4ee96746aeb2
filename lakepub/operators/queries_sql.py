"""Independent DuckDB SQL reference implementations of this package's queries, used in tests."""

from lakepub.functions.queries_sql import DURATION_HOURS

IS_NOT_BLOCKED = (
    "len(list_filter(tags, lambda tag: tag IS NULL OR tag = 'blocked')) = 0"
)
IS_QUALIFYING = "(score_text = 'pinned' OR (kind <> 'error' AND try_cast(score_text AS DOUBLE) > 100))"

NON_BLOCKED_RECORDS = f"SELECT row_id, tags FROM lake_records WHERE {IS_NOT_BLOCKED}"

NON_DELETED_RECORDS = "SELECT row_id, deleted FROM lake_records WHERE deleted = 0"

RECORDS_OF_ALLOWED_TIERS = (
    "SELECT row_id, tier FROM lake_records WHERE tier IN ('A', 'B', 'C')"
)

RECORDS_WITH_IDS = "SELECT row_id, entity_id FROM lake_records WHERE row_id IS NOT NULL"

QUALIFYING_RECORDS = (
    f"SELECT row_id, kind, score_text FROM lake_records WHERE {IS_QUALIFYING}"
)

RECORDS_WITH_DELAYS = f"""
SELECT *, {DURATION_HOURS} AS duration_hours,
    date_diff('second', date_trunc('second', ended_at), date_trunc('second', landed_at))
        AS delay_seconds
FROM lake_records
"""

NARROW_RECORDS = "SELECT * EXCLUDE (payload, tags) FROM lake_records"

KEYS_AND_MEASURES = "SELECT item_key, entity_id, row_id, measure FROM lake_records"

PRICED_ITEMS = """
SELECT item_key, coalesce(external_ref, 'unknown') AS external_ref,
    coalesce(price::DOUBLE, -1) AS price, coalesce(pack_size, 1)::BIGINT AS pack_size,
    coalesce(mass, -1) AS mass, coalesce(is_active, true) AS is_active,
    coalesce(readings, []) AS readings, 'XTS' AS currency
FROM item_profiles
"""

LATEST_DELIVERIES = """
SELECT *, count(*) OVER (PARTITION BY row_id) AS deliveries
FROM lake_records
WHERE row_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY row_id
    ORDER BY landed_at DESC NULLS LAST, entity_id DESC NULLS LAST, item_key DESC NULLS LAST,
        measure DESC NULLS LAST, payload DESC NULLS LAST, kind DESC NULLS LAST,
        score_text DESC NULLS LAST, tier DESC NULLS LAST, deleted DESC NULLS LAST,
        list_transform(tags, lambda tag: coalesce('1' || tag, '0')) DESC NULLS LAST,
        started_at DESC NULLS LAST, ended_at DESC NULLS LAST
) = 1
"""

PRIOR_COUNTS = """
SELECT entity_id, started_at, row_id, item_key,
    count(item_key) OVER (
        PARTITION BY entity_id
        ORDER BY started_at NULLS FIRST, row_id NULLS FIRST, item_key NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS prior_count
FROM lake_records
"""

RUNNING_MINIMA = """
SELECT entity_id, started_at, row_id, measure,
    coalesce(min(measure) OVER (
        PARTITION BY entity_id
        ORDER BY started_at NULLS FIRST, row_id NULLS FIRST, measure NULLS FIRST
        ROWS UNBOUNDED PRECEDING
    ), 0) AS running_min
FROM lake_records
"""

SORTED_KEYS = """
SELECT row_number() OVER (ORDER BY entity_id NULLS FIRST, item_key NULLS FIRST, row_id NULLS FIRST)
    AS sort_position, entity_id, item_key, row_id
FROM lake_records
"""
