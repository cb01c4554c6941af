"""DuckDB reference SQL for the queries with exact results, computed by enumerating every window.

Requires `documents` and `benchmark` views. Rows are keyed by row number, as IDs may not be unique.
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT * EXCLUDE (text), row_number() OVER () AS number, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark
        UNION ALL BY NAME SELECT false AS is_item, doc_id, text FROM documents)
), windows AS (
    SELECT item_id, least(len(words), 10) AS size, unnest([
        array_to_string(words[i : i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))
    ]) AS phrase
    FROM texts WHERE is_item AND len(words) > 0
), words AS (
    SELECT number, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts WHERE NOT is_item
), runs AS (
    SELECT number, place, list(word) OVER (
        PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM words
), sized AS (
    SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM runs
), hits AS (
    SELECT number, item_id, unnest(range(place, place + windows.size)) AS place
    FROM sized JOIN windows
        ON sized.size = windows.size AND array_to_string(run[1 : sized.size], ' ') = phrase
), found AS (
    SELECT number, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY number
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (number) WHERE NOT is_item
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS number,
        regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, number, len(words) AS size,
        unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS phrase
    FROM words
), starts AS (
    SELECT number, place, word, doc_id IS NOT NULL AND place + 19 <= size
        AND rank() OVER (PARTITION BY phrase ORDER BY doc_id NULLS LAST, place) > 1 AS repeats
    FROM windows
), judged AS (
    SELECT *, bool_or(repeats) OVER (
        PARTITION BY number ORDER BY place ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS removed
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (number) GROUP BY number, doc_id
"""
