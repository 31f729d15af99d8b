WITH arrivals AS (
    SELECT * FROM silver_customers WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, ingested_at, updated_at
        ORDER BY full_name DESC, email DESC, phone DESC, city DESC, country DESC, segment DESC, signup_date DESC,
                 created_at DESC
    ) = 1
)
SELECT
    customer_id, full_name, email, phone, city, country, segment,
    updated_at AS start_at,
    lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS end_at
FROM arrivals a
WHERE NOT EXISTS (
    SELECT 1 FROM arrivals b
    WHERE b.customer_id = a.customer_id AND b.ingested_at < a.ingested_at AND b.updated_at >= a.updated_at
)
