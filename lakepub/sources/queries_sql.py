"""Independent DuckDB SQL reference implementations of this package's queries, used in tests."""

from lakepub.functions.queries_sql import KIND_GROUP
from lakepub.operators.queries_sql import IS_NOT_BLOCKED, LATEST_DELIVERIES

RAW_RECORDS = "SELECT * FROM lake_records"

CLEANSED_RECORDS = f"""
SELECT * EXCLUDE (payload), (measure <> 0 IS TRUE)::INT AS has_measure
FROM lake_records
WHERE deleted = 0 AND {IS_NOT_BLOCKED}
"""

COHORT = f"""
SELECT *, {KIND_GROUP} AS kind_group
FROM ({CLEANSED_RECORDS})
WHERE tier IN ('A', 'B', 'C') AND row_id IS NOT NULL
"""

CLEANSED_LATEST_DELIVERIES = f"""
SELECT * EXCLUDE (payload, deliveries), (measure <> 0 IS TRUE)::INT AS has_measure
FROM ({LATEST_DELIVERIES})
WHERE deleted = 0 AND {IS_NOT_BLOCKED}
"""
