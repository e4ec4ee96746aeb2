"""Independent DuckDB SQL reference implementations of this package's queries, used in tests."""

BUCKET_ENTRIES = """
SELECT *, split_part(object_key, '/', 2) AS queue_name,
    split_part(object_key, '/', 3) AS snapshot_name
FROM bucket_objects
WHERE regexp_matches(object_key, '^queues/[^/]+/[^/]+/')
"""

BUCKET_COMMITS = """
SELECT split_part(object_key, '/', 2) AS queue_name,
    split_part(object_key, '/', 3) AS snapshot_name, last_modified AS committed_at,
    row_number() OVER (PARTITION BY queue_name ORDER BY committed_at DESC, snapshot_name DESC)
        AS recency
FROM bucket_objects
WHERE regexp_full_match(object_key, 'queues/[^/]+/[^/]+/_SUCCESS') AND etag <> ''
"""

QUEUE_COMMITS = BUCKET_COMMITS.replace("bucket_objects", "queue_objects")

EXPIRED_OBJECTS = f"""
SELECT object_key, queue_name, snapshot_name, size_bytes,
    CASE WHEN object_key = concat_ws('/', 'queues', queue_name, snapshot_name, '_SUCCESS')
        THEN 1 ELSE 2 END AS delete_wave
FROM ({BUCKET_ENTRIES}) JOIN ({BUCKET_COMMITS}) USING (queue_name, snapshot_name)
WHERE recency > 3
"""
