"""Independent DuckDB SQL reference implementations for testing this package's exact queries."""

from lakepub.functions.queries_sql import DURATION_SECONDS
from lakepub.operators.queries_sql import IS_NOT_BLOCKED, IS_QUALIFYING
from lakepub.serving.queries_sql import FEATURE_COLUMNS, VALUE_COLUMNS, build_dedup_sql
from lakepub.sources.queries_sql import COHORT
from lakepub.storage.queries_sql import BUCKET_COMMITS, BUCKET_ENTRIES, QUEUE_COMMITS

FILTER_FUNNEL = f"""
WITH labelled AS (
    SELECT entity_id, CASE
        WHEN ({IS_NOT_BLOCKED}) IS NOT TRUE THEN 'tags'
        WHEN deleted IS DISTINCT FROM 0 THEN 'deleted'
        WHEN (tier IN ('A', 'B', 'C')) IS NOT TRUE THEN 'tier'
        WHEN row_id IS NULL THEN 'row_id'
        WHEN {IS_QUALIFYING} THEN 'kept'
        ELSE 'score' END AS outcome
    FROM lake_records
)
SELECT outcome, count(labelled.outcome) AS row_count, count(DISTINCT entity_id) AS entity_count
FROM unnest(['tags', 'deleted', 'tier', 'row_id', 'kept', 'score']) outcomes(outcome)
LEFT JOIN labelled USING (outcome)
GROUP BY outcome
"""

_IS_PRESENT = {
    "row_id": "row_id <> 0",
    "entity_id": "entity_id <> 0",
    "item_key": "item_key <> 0",
    "measure": "measure <> 0",
    "payload": "payload <> ''",
    "kind": "kind <> ''",
    "score_text": "score_text <> ''",
    "tier": "tier <> ''",
    "deleted": "deleted <> 0",
    "tags": "len(tags) > 0",
    "started_at": "started_at IS NOT NULL",
    "ended_at": "ended_at IS NOT NULL",
    "landed_at": "landed_at IS NOT NULL",
}

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS null_rows,
        count({name}) FILTER (NOT ({is_present})) AS empty_rows,
        count(*) FILTER ({is_present}) AS present_rows, count(DISTINCT {name}) AS distinct_values
    FROM lake_records
    """ for name, is_present in _IS_PRESENT.items())

_PATTERN = " || ".join(
    f"if({is_present}, '1', '0')"
    for name, is_present in _IS_PRESENT.items()
    if name not in ("payload", "deleted", "landed_at")
)

PRESENCE_PATTERNS = f"""
SELECT pattern, pattern::BIT::BIGINT::VARCHAR AS pattern_value, count(*) AS row_count
FROM (SELECT {_PATTERN} AS pattern FROM lake_records)
GROUP BY pattern
"""

LATE_ARRIVALS = """
WITH delays AS (
    SELECT ended_at::DATE AS end_date, greatest(0, date_diff('hour',
        date_trunc('hour', ended_at - INTERVAL 30 MINUTE),
        date_trunc('hour', landed_at - INTERVAL 30 MINUTE))) AS missed
    FROM lake_records
    WHERE ended_at IS NOT NULL AND landed_at IS NOT NULL
)
SELECT end_date, count(*) AS row_count, count(*) FILTER (missed > 0) AS late_rows,
    max(missed) AS max_missed_runs,
    list_sort(list(missed))[(count(*) * 95 + 99) // 100] AS p95_missed_runs
FROM delays
GROUP BY end_date
"""

CLIPPED_DURATIONS = f"""
WITH RECURSIVE passes AS (
    SELECT tier, 0 AS pass, list({DURATION_SECONDS}) AS kept, count(*) AS total
    FROM ({COHORT}) WHERE {DURATION_SECONDS} IS NOT NULL GROUP BY tier
    UNION ALL
    SELECT tier, pass + 1, remaining, total
    FROM (
        SELECT *, list_filter(kept, lambda seconds: abs(seconds - mean) <= reach) AS remaining
        FROM (SELECT *, list_avg(kept) AS mean, 5 * list_stddev_pop(kept) AS reach FROM passes)
    )
    WHERE len(remaining) < len(kept)
)
SELECT tier, pass AS rounds, len(kept) AS kept_rows, total - len(kept) AS removed_rows,
    list_min(kept) / 3600 AS min_hours, list_max(kept) / 3600 AS max_hours,
    list_avg(kept) / 3600 AS mean_hours
FROM passes
QUALIFY pass = max(pass) OVER (PARTITION BY tier)
"""

QUEUE_STALENESS = f"""
SELECT queue_name, snapshot_name, committed_at,
    date_sub('second', committed_at, (SELECT max(last_modified) FROM bucket_objects)) AS age_seconds
FROM (
    SELECT DISTINCT split_part(object_key, '/', 2) AS queue_name
    FROM bucket_objects WHERE regexp_matches(object_key, '^queues/[^/]+/')
)
LEFT JOIN (FROM ({BUCKET_COMMITS}) WHERE recency = 1) USING (queue_name)
"""

ABANDONED_SNAPSHOTS = f"""
WITH commits AS ({BUCKET_COMMITS}), folders AS (
    SELECT queue_name, snapshot_name, count(*) AS object_count,
        sum(size_bytes)::BIGINT AS total_bytes, max(last_modified) AS last_write
    FROM ({BUCKET_ENTRIES}) ANTI JOIN commits USING (queue_name, snapshot_name)
    GROUP BY ALL
)
SELECT *, EXISTS (
    FROM commits WHERE commits.queue_name = folders.queue_name AND committed_at > last_write
) AS superseded
FROM folders
"""

MISSED_RUNS = f"""
WITH runs AS (
    SELECT *, try_strptime(snapshot_name, '%Y%m%d-%H%M%S.parquet') AS began FROM ({BUCKET_COMMITS})
), covered AS (
    SELECT DISTINCT queue_name, date_trunc('hour', began) AS hour_start
    FROM runs WHERE strftime(began, '%Y%m%d-%H%M%S.parquet') = snapshot_name
), gaps AS (
    SELECT *, lag(hour_start) OVER (PARTITION BY queue_name ORDER BY hour_start) AS previous
    FROM covered
)
SELECT queue_name, previous + INTERVAL 1 HOUR AS first_hour,
    hour_start - INTERVAL 1 HOUR AS last_hour,
    date_diff('hour', previous, hour_start) - 1 AS missed_hours
FROM gaps
WHERE missed_hours > 0
"""

SNAPSHOT_LIVE_INTERVALS = f"""
WITH commits AS (
    SELECT *, date_trunc('hour', committed_at - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS run
    FROM ({BUCKET_COMMITS})
), picked AS (
    SELECT queue_name, snapshot_name, committed_at,
        CASE WHEN recency = min(recency) OVER (PARTITION BY queue_name, run) THEN run END
            AS live_from
    FROM commits
)
SELECT *, (
    SELECT min(later.live_from) FROM picked later
    WHERE later.queue_name = picked.queue_name AND later.live_from > picked.live_from
) AS live_until
FROM picked
"""

STORAGE_BY_FOLDER = """
WITH cut AS (SELECT *, left(object_key, unnest(range(len(object_key) + 1))) AS folder
    FROM bucket_objects)
SELECT folder, (len(string_split(folder, '/')) - 1)::INT AS folder_depth, count(*) AS object_count,
    sum(size_bytes)::BIGINT AS total_bytes,
    count(*) FILTER (size_bytes BETWEEN 1 AND 1048575) AS small_objects,
    max(last_modified) AS last_write
FROM cut
WHERE folder = '' OR ends_with(folder, '/')
GROUP BY folder
"""

SNAPSHOT_AUDIT = f"""
WITH by_key AS (
    SELECT queue_name, snapshot_name, item_key, end_month, count(*) AS copies,
        count(DISTINCT ({VALUE_COLUMNS})) AS variants
    FROM snapshot_rows GROUP BY ALL
)
SELECT queue_name, snapshot_name, committed_at IS NOT NULL AS is_committed,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (item_key IS NULL), 0)::BIGINT AS null_key_rows,
    count(item_key) AS distinct_keys, count(item_key) FILTER (variants > 1) AS conflicting_keys
FROM by_key FULL JOIN ({QUEUE_COMMITS}) USING (queue_name, snapshot_name)
GROUP BY ALL
"""

FEATURE_HISTORY = f"""
WITH commits AS ({QUEUE_COMMITS}), served AS (
    FROM ({build_dedup_sql("FROM snapshot_rows", "queue_name, snapshot_name, item_key, end_month")})
    JOIN commits USING (queue_name, snapshot_name)
), flagged AS (
    SELECT *, (lag((recency - 1, {VALUE_COLUMNS})) OVER (
        PARTITION BY queue_name, item_key, end_month ORDER BY recency DESC
    ) IS DISTINCT FROM (recency, {VALUE_COLUMNS}))::INT AS begins
    FROM served
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY queue_name, item_key, end_month ORDER BY recency DESC)
        AS stretch
    FROM flagged
), stretches AS (
    SELECT queue_name, arg_max(snapshot_name, recency) AS first_snapshot, {FEATURE_COLUMNS},
        min(committed_at) AS valid_from, min(recency) - 1 AS recency
    FROM numbered GROUP BY queue_name, stretch, {FEATURE_COLUMNS}
)
SELECT stretches.* EXCLUDE (recency), committed_at AS valid_to
FROM stretches LEFT JOIN commits USING (queue_name, recency)
"""

FEATURE_DRIFT = f"""
WITH pairs AS (
    SELECT *, unnest(['duration_hours', 'prior_count', 'running_min', 'has_kind']) AS feature
    FROM table_pointers WHERE live_table <> standby_table
), numbers AS (
    FROM (UNPIVOT serving_rows ON {VALUE_COLUMNS} INTO NAME feature VALUE x) WHERE isfinite(x)
), sided AS (
    SELECT table_alias, pairs.feature, x, if(table_name = live_table, x, NULL) AS live,
        if(table_name = standby_table, x, NULL) AS standby
    FROM pairs LEFT JOIN numbers
        ON numbers.feature = pairs.feature AND table_name IN (live_table, standby_table)
), gaps AS (
    SELECT *, abs(count(live) OVER upto / nullif(count(live) OVER whole, 0)
        - count(standby) OVER upto / nullif(count(standby) OVER whole, 0)) AS gap
    FROM sided
    WINDOW whole AS (PARTITION BY table_alias, feature),
        upto AS (PARTITION BY table_alias, feature ORDER BY x)
)
SELECT table_alias, feature, count(live) AS live_values, count(standby) AS standby_values,
    avg(live) AS live_mean, avg(standby) AS standby_mean, max(gap) AS max_gap
FROM gaps
GROUP BY ALL
"""
