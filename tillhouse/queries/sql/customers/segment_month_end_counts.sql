WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(start_at)), max(start_at), INTERVAL 1 MONTH)) AS month_start
    FROM dim_customer
)
SELECT month_start::DATE AS month_start, segment, country, count(*) AS customer_count
FROM months
JOIN dim_customer
    ON start_at < month_start + INTERVAL 1 MONTH AND coalesce(end_at, 'infinity') >= month_start + INTERVAL 1 MONTH
GROUP BY ALL
