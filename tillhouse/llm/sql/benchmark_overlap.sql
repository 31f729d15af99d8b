WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
        UNION ALL
        SELECT NULL, item_id::VARCHAR, true, text FROM benchmark
    )
), stretches AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (
        SELECT row_no, item_id, is_item, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM texts
    )
), item_windows AS (
    SELECT DISTINCT item_id, ahead FROM stretches WHERE is_item AND len(ahead) = least(n, 10)
), document_windows AS (
    SELECT row_no, place, ahead[:size] AS ahead
    FROM stretches JOIN (SELECT DISTINCT len(ahead) AS size FROM item_windows) ON size <= len(ahead)
    WHERE NOT is_item
), hits AS (
    SELECT row_no, item_id, unnest(range(place, place + len(ahead))) AS hit
    FROM document_windows JOIN item_windows USING (ahead)
)
SELECT
    doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT hit) AS n_hit,
    count(DISTINCT hits.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
GROUP BY row_no, doc_id
