"""DuckDB reference implementations of the corpus queries that can be expressed in SQL, for comparison in tests."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false, doc_id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
        AS given (is_item, id, text)
),
passages AS (
    SELECT id AS item_id, least(len(words), 10) AS size, words[place:place + 9] AS passage
    FROM texts, generate_series(1, greatest(len(words) - 9, 1)) AS places (place)
    WHERE is_item AND len(words) > 0
),
runs AS (
    SELECT id, unnest([{'place': p, 'passage': words[p:p + size - 1]} FOR p IN range(1, len(words) - size + 2)]) AS run
    FROM texts, (SELECT DISTINCT size FROM passages)
    WHERE NOT is_item
),
hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (
        SELECT id, item_id, unnest(range(run.place, run.place + size)) AS word
        FROM runs JOIN passages ON run.passage = passages.passage
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
"""
