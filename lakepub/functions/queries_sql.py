"""Independent DuckDB SQL reference implementations of this package's queries, used in tests."""

DURATION_SECONDS = """date_diff(
    'second', date_trunc('second', started_at), date_trunc('second', ended_at))"""
DURATION_HOURS = f"coalesce({DURATION_SECONDS} / 3600, 0)"
END_MONTH = "coalesce(month(ended_at), 0)::INT"
KIND_GROUP = """CASE WHEN kind IN ('view', 'click') THEN 'browse'
    WHEN kind IN ('purchase', 'signup') THEN 'convert' ELSE 'none' END"""

IS_PLAIN_KEY = r"regexp_full_match(external_ref, '[a-zA-Z0-9]*\n?')"
REF_KEY = f"CASE WHEN {IS_PLAIN_KEY} THEN external_ref ELSE md5(external_ref) END"

MEDIAN_READING = """CASE
    WHEN len(readings) = 0 THEN 'NaN'::DOUBLE
    WHEN len(readings) > list_count(readings) THEN NULL
    WHEN isnan(list_max(readings)) THEN 'NaN'::DOUBLE
    ELSE (list_sort(readings)[(len(readings) + 1) // 2]
        + list_sort(readings)[len(readings) // 2 + 1]) / 2
END::FLOAT"""

FLAGS_VALUE = r"""CASE
    WHEN regexp_full_match(flag_bits, '[\s\v]*[+-]?(0[bB]_?)?[01](_?[01])*[\s\v]*')
    THEN CASE WHEN flag_bits LIKE '%-%1%' THEN '-' ELSE '' END || list_reduce(
        list_transform(regexp_extract_all(flag_bits, '[01]'), lambda digit: digit::BIGNUM),
        lambda total, digit: total + total + digit
    )::VARCHAR
END"""

NORMALIZED_KEYS = f"""
SELECT item_key, {REF_KEY} AS ref_key, coalesce(NOT {IS_PLAIN_KEY}, false) AS was_hashed
FROM item_profiles
"""

DECODED_NOTES = """
SELECT item_key,
    CASE WHEN raw_note IS NOT NULL THEN try(decode(raw_note)) IS NOT NULL END AS is_valid,
    CASE WHEN raw_note IS NOT NULL THEN coalesce(try(decode(raw_note)), '') END AS note_text
FROM item_profiles
"""

PROFILE_PRESENCE_FLAGS = """
SELECT item_key,
    (external_ref <> '' IS TRUE)::INT AS has_external_ref,
    (len(readings) > 0 IS TRUE)::INT AS has_readings,
    (flag_bits <> '' IS TRUE)::INT AS has_flag_bits,
    (octet_length(raw_note) > 0 IS TRUE)::INT AS has_raw_note,
    (price <> 0 IS TRUE)::INT AS has_price,
    (pack_size <> 0 IS TRUE)::INT AS has_pack_size,
    (mass <> 0 IS TRUE)::INT AS has_mass,
    (is_active IS TRUE)::INT AS has_is_active,
    (extent IS NOT NULL)::INT AS has_extent,
    (listed_on IS NOT NULL)::INT AS has_listed_on,
    (updated_at IS NOT NULL)::INT AS has_updated_at
FROM item_profiles
"""

RECORD_PRESENCE_FLAGS = """
SELECT row_id, (measure <> 0 IS TRUE)::INT AS has_measure, (kind <> '' IS TRUE)::INT AS has_kind,
    (len(tags) > 0 IS TRUE)::INT AS has_tags
FROM lake_records
"""

MEDIAN_READINGS = (
    f"SELECT item_key, {MEDIAN_READING} AS median_reading FROM item_profiles"
)

FLAG_VALUES = f"SELECT item_key, {FLAGS_VALUE} AS flags_value FROM item_profiles"

DURATIONS = f"SELECT row_id, {DURATION_HOURS} AS duration_hours FROM lake_records"

HOURS_OF_DAY = """
SELECT row_id, coalesce(hour(started_at), 0)::INT AS start_hour,
    coalesce(hour(ended_at), 0)::INT AS end_hour
FROM lake_records
"""

END_MONTHS = f"SELECT row_id, {END_MONTH} AS end_month FROM lake_records"

FILLED_VALUES = """
SELECT row_id, coalesce(measure, 0) AS measure, coalesce(kind, 'none') AS kind FROM lake_records
"""

KIND_GROUPS = f"SELECT row_id, kind, {KIND_GROUP} AS kind_group FROM lake_records"
