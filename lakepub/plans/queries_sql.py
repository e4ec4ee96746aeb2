"""Independent DuckDB SQL reference implementations of this package's queries, used in tests."""

from lakepub.functions.queries_sql import (
    DURATION_HOURS,
    END_MONTH,
    FLAGS_VALUE,
    MEDIAN_READING,
    REF_KEY,
    DURATION_SECONDS,
)
from lakepub.operators.queries_sql import IS_QUALIFYING
from lakepub.serving.queries_sql import build_dedup_sql
from lakepub.sources.queries_sql import COHORT


def build_features_sql(predicate: str = "true", ids: str = "") -> str:
    """Build SQL selecting the ``ids`` columns and features of cohort rows matching ``predicate``."""
    return f"""
    SELECT {ids} item_key, {END_MONTH} AS end_month, {DURATION_HOURS} AS duration_hours,
        count(item_key) OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS prior_count,
        coalesce(min(measure) OVER (history ROWS UNBOUNDED PRECEDING), 0) AS running_min,
        (kind <> '' IS TRUE)::INT AS has_kind
    FROM ({COHORT})
    WHERE {predicate}
    WINDOW history AS (
        PARTITION BY entity_id
        ORDER BY measure NULLS FIRST, row_id, item_key NULLS FIRST, kind NULLS FIRST,
            score_text NULLS FIRST, started_at NULLS FIRST, ended_at NULLS FIRST
    )
    QUALIFY {IS_QUALIFYING}
    """


FEATURES = build_features_sql()

FEATURES_WITH_IDS = build_features_sql(ids="entity_id, row_id,")

SERVED_FEATURES = build_dedup_sql(FEATURES)

LAST_TWO_CYCLES = f"""
SELECT true AS is_live, * FROM ({SERVED_FEATURES})
UNION ALL
SELECT false, * FROM ({build_dedup_sql(build_features_sql("landed_at < '2024-10-01'"))})
"""

REFRESHED_FEATURES = f"""
SELECT *, EXISTS (
    SELECT 1 FROM ({COHORT}) arrival
    WHERE arrival.entity_id IS NOT DISTINCT FROM stored.entity_id
        AND (landed_at < '2024-12-24') IS NOT TRUE
) AS recomputed
FROM ({FEATURES_WITH_IDS}) stored
"""

TIME_FEATURES = f"""
SELECT row_id, started_at, ended_at, {DURATION_HOURS} AS duration_hours,
    coalesce(hour(started_at), 0)::INT AS start_hour, coalesce(hour(ended_at), 0)::INT AS end_hour,
    {END_MONTH} AS end_month
FROM lake_records
"""

HISTORY_BY_TIME = """
SELECT entity_id, started_at, row_id, item_key, measure,
    count(item_key) OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_count,
    coalesce(min(measure) OVER (history ROWS UNBOUNDED PRECEDING), 0) AS running_min
FROM lake_records
WINDOW history AS (
    PARTITION BY entity_id
    ORDER BY started_at NULLS FIRST, row_id NULLS FIRST, item_key NULLS FIRST, measure NULLS FIRST
)
"""

ENTITY_MEDIANS = f"""
SELECT entity_id, count(*) AS row_count,
    (median(measure) FILTER (isfinite(measure)))::FLOAT AS median_measure,
    median({DURATION_SECONDS} / 3600)::FLOAT AS median_hours
FROM ({COHORT})
GROUP BY entity_id
"""

PRIOR_MEDIANS = f"""
SELECT entity_id, row_id, started_at, ended_at,
    (median({DURATION_SECONDS} / 3600) OVER (
        PARTITION BY entity_id ORDER BY started_at NULLS FIRST, row_id, ended_at NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ))::FLOAT AS prior_median_hours
FROM ({COHORT})
"""

KEY_COLLISIONS = f"""
SELECT {REF_KEY} AS ref_key, count(*) AS item_count, count(DISTINCT external_ref) AS distinct_refs,
    min(item_key) AS least_item, max(item_key) AS greatest_item
FROM item_profiles
WHERE external_ref IS NOT NULL
GROUP BY ref_key
HAVING count(*) > 1
"""

PROFILE_FEATURES = f"""
SELECT {REF_KEY} AS ref_key, item_key, {MEDIAN_READING} AS median_reading,
    {FLAGS_VALUE} AS flags_value, (price <> 0 IS TRUE)::INT AS has_price
FROM item_profiles
WHERE external_ref <> ''
QUALIFY row_number() OVER (
    PARTITION BY ref_key ORDER BY updated_at DESC NULLS LAST, item_key DESC
) = 1
"""

MONTHLY_SALES = f"""
SELECT item_key, coalesce(month(ended_at), 0)::INT AS end_month, count(*) AS row_count,
    count(DISTINCT entity_id) AS entity_count, count(*) FILTER (kind = 'purchase') AS purchases,
    purchases * any_value(price)::DECIMAL(38, 2) AS revenue
FROM ({COHORT}) LEFT JOIN item_profiles USING (item_key)
WHERE item_key IS NOT NULL
GROUP BY 1, 2
"""
