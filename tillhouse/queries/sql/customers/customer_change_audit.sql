WITH versions AS (
    SELECT customer_id, updated_at, min(ingested_at) AS arrived_at FROM raw_customers GROUP BY ALL
),
late AS (
    SELECT customer_id FROM versions a
    WHERE EXISTS (
        SELECT 1 FROM versions b
        WHERE b.customer_id = a.customer_id AND b.updated_at > a.updated_at AND b.arrived_at < a.arrived_at
    )
)
SELECT
    customer_id, count(*) AS row_count, count(*) - count(updated_at) AS unsequenced_rows,
    count(DISTINCT updated_at) AS version_count, count(updated_at) - count(DISTINCT updated_at) AS repeated_rows,
    (SELECT count(*) FROM late WHERE late.customer_id = r.customer_id) AS late_versions
FROM raw_customers r
WHERE customer_id IS NOT NULL
GROUP BY customer_id
