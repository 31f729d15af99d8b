WITH islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY customer_id ORDER BY start_at)
        - row_number() OVER (PARTITION BY customer_id, segment, city, country ORDER BY start_at) AS island
    FROM dim_customer
)
SELECT
    customer_id,
    min(start_at) AS start_at,
    last(end_at ORDER BY updated_at) AS end_at,
    segment, city, country,
    last(full_name ORDER BY updated_at) AS full_name,
    last(email ORDER BY updated_at) AS email,
    last(phone ORDER BY updated_at) AS phone,
    count(*) AS version_count
FROM islands
GROUP BY customer_id, segment, city, country, island
