"""DuckDB equivalents of the predefined queries that can be expressed in SQL."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_HITS = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS n
    FROM benchmark
), phrases AS (
    SELECT item, n, unnest([array_to_string(words[i:i + n - 1], ' ')
        FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM items WHERE n > 0
), windows AS (
    SELECT doc_id, n, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id, n ORDER BY place ROWS BETWEEN CURRENT ROW AND n - 1 FOLLOWING
    ) AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
        (SELECT DISTINCT n FROM phrases)
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item)) AS found
    FROM (
        SELECT doc_id, item, unnest(range(place, place + n)) AS hit
        FROM windows JOIN phrases USING (n, phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(found), 0) AS n_items,
    sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
    found IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
