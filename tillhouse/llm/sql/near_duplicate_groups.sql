WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, string_agg(word, ' ') OVER ahead AS shingle
    FROM (SELECT row_no, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(n - 3, 1)
), sizes AS (
    SELECT row_no, count(*) AS size FROM shingles GROUP BY row_no
), links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.row_no AS one, b.row_no AS other, count(*) AS in_both
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes a ON a.row_no = one
    JOIN sizes b ON b.row_no = other
    WHERE 100 * in_both >= 85 * (a.size + b.size - in_both)
), reachable(row_no, reached_row, reached_id) AS (
    SELECT row_no, row_no, doc_id FROM texts
    UNION
    SELECT other, reached_row, reached_id FROM reachable JOIN links ON one = row_no
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached_id) AS component_id, count(*) AS component_size
FROM texts JOIN reachable USING (row_no) LEFT JOIN sizes USING (row_no)
GROUP BY row_no, doc_id
