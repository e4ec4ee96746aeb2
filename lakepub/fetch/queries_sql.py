"""Independent DuckDB SQL reference implementations of this package's queries, used in tests.

Queries that parse JSON are omitted because DuckDB's JSON parser isn't strict.
"""

_STATUS = "CASE WHEN wait_ms > 500 THEN 408 ELSE coalesce(http_status, 500) END"

_FIRST_ATTEMPTS = (
    "FROM fetch_requests LEFT JOIN (FROM http_replies WHERE attempt = 1) USING (url)"
)

DOWNLOAD_RESULTS = f"""
WITH answered AS (
    SELECT request_id, destination, body,
        CASE WHEN list_has_any(string_split(destination, '/'), ['', '.', '..']) OR EXISTS (
            FROM fetch_requests other WHERE starts_with(other.destination, own.destination || '/')
        ) THEN 0 ELSE {_STATUS} END AS status_code
    FROM ({_FIRST_ATTEMPTS}) own
    WHERE destination <> ''
), calls AS (
    SELECT *, (status_code = 200 AND NOT contains(destination, chr(0))
        AND list_max([strlen(part) FOR part IN string_split(destination, '/')]) <= 255
        AND body NOT IN (''::BLOB, 'null'::BLOB, '{{"detail":"Not Found"}}'::BLOB)) IS TRUE
        AS downloaded
    FROM answered
), files AS (
    SELECT destination, arg_max(body, request_id) AS content FROM calls WHERE downloaded GROUP BY 1
)
SELECT request_id, status_code, downloaded, octet_length(content) AS file_bytes,
    md5(content) AS file_md5
FROM calls LEFT JOIN files USING (destination)
"""

RESULTS_AFTER_RETRIES = f"""
SELECT request_id, if(url IS NULL, 0, attempt) AS attempts, {_STATUS} AS status_code,
    status_code IN (408, 429) OR status_code BETWEEN 500 AND 599 AS gave_up
FROM (SELECT request_id, url, unnest([1, 2, 3]) AS attempt FROM fetch_requests)
LEFT JOIN http_replies USING (url, attempt)
WHERE NOT gave_up OR attempt = 3
QUALIFY attempt = min(attempt) OVER (PARTITION BY request_id)
"""

HEALTH_BY_HOST = f"""
WITH calls AS (
    SELECT wait_ms, http_status, wait_ms > 500 IS TRUE AS slow,
        coalesce(translate(regexp_extract(url, '^[hH][tT][tT][pP][sS]?://([^/:?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host
    FROM ({_FIRST_ATTEMPTS})
)
SELECT host, count(*) AS request_count, count(*) FILTER (slow) AS timeouts,
    count(*) FILTER (NOT slow AND http_status IS NULL) AS no_connection,
    count(*) FILTER (NOT slow AND http_status <> 200) AS bad_status,
    count(*) FILTER (NOT slow AND http_status = 200) AS succeeded,
    list_sort(list(wait_ms), 'ASC', 'NULLS LAST')[(count(wait_ms) * 95 + 99) // 100] AS p95_wait_ms
FROM calls
GROUP BY host
"""
