WITH marked AS (
    SELECT *,
        ingested_at < '2026-01-01' AS in_first,
        max(audit_at) FILTER (ingested_at < '2026-01-01') OVER (PARTITION BY entity) AS first_mark,
        max(audit_at) OVER (PARTITION BY entity) AS second_mark
    FROM audited_rows
),
taken AS (
    SELECT *,
        [in_first, first_mark IS NULL OR (audit_at > first_mark) IS TRUE, second_mark IS NULL] AS taken_in
    FROM marked
),
runs AS (
    SELECT entity, unnest([1, 2, 3]) AS run_no FROM declared_columns WHERE is_id
)
SELECT
    entity, run_no,
    count(*) FILTER (taken_in[run_no]) AS rows_taken,
    max(audit_at) FILTER (list_bool_or(taken_in[:run_no])) AS high_mark,
    count(*) FILTER (run_no > 1 AND NOT list_bool_or(taken_in[:run_no])) AS rows_missed
FROM runs
LEFT JOIN taken USING (entity)
GROUP BY entity, run_no
