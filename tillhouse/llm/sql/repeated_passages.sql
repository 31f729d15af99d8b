WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), stretches AS (
    SELECT *, CASE WHEN place + 49 <= n THEN md5(string_agg(word, ' ') OVER ahead) END AS stretch
    FROM (
        SELECT row_no, doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    )
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, coalesce(stretch IS NOT NULL AND min(doc_id) OVER (PARTITION BY stretch) < doc_id, false) AS starts_repeat
    FROM stretches
), covered AS (
    SELECT row_no, place, word,
        bool_or(starts_repeat) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING) AS is_removed
    FROM judged
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (row_no)
GROUP BY row_no, doc_id
