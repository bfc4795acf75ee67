-- DuckDB: every stretch of every document against every benchmark window, without any filter.
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS n, unnest([
        array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))
    ]) AS passage
    FROM split
    WHERE kind = 'item' AND len(words) > 0
), places AS (
    SELECT id AS doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i
    FROM split
    WHERE kind = 'document'
), stretches AS (
    SELECT doc_id, i, list(word) OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS words
    FROM places
), passages AS (
    SELECT doc_id, i, array_to_string(words[:n], ' ') AS passage
    FROM stretches, (SELECT DISTINCT n FROM windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(i, i + n)) AS place
    FROM passages JOIN windows USING (passage)
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(totals.n_hit, 0) AS n_hit,
    coalesce(totals.n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN totals ON totals.doc_id = id
WHERE kind = 'document'
