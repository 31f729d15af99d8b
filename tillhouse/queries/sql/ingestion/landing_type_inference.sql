WITH cells AS (
    SELECT h.entity, column_name, fields[place] AS v
    FROM landed_headers h
    LEFT JOIN landed_lines l ON l.file_name = h.file_name AND NOT is_header
)
SELECT
    entity, column_name,
    CASE count(v)
        WHEN 0 THEN 'string'
        WHEN count(try_cast(v AS INT)) FILTER (regexp_full_match(v, '[+-]?\d+')) THEN 'int'
        WHEN count(try_cast(v AS BIGINT)) FILTER (regexp_full_match(v, '[+-]?\d+')) THEN 'bigint'
        WHEN count(*) FILTER (regexp_full_match(v, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')) THEN 'double'
        WHEN count(try_cast(v AS DATE)) FILTER (regexp_full_match(v, '\d{4}-\d\d-\d\d')) THEN 'date'
        WHEN count(try_cast(v AS TIMESTAMP))
            FILTER (regexp_full_match(v, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?')) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(v) AS value_count
FROM cells
GROUP BY entity, column_name
