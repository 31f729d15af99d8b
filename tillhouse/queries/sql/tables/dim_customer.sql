SELECT
    * EXCLUDE (ingested_at),
    updated_at AS start_at,
    lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS end_at
FROM (
    SELECT * FROM silver_customers WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, updated_at
        ORDER BY ingested_at DESC, full_name DESC, email DESC, phone DESC, city DESC, country DESC, segment DESC,
                 signup_date DESC, created_at DESC
    ) = 1
)
