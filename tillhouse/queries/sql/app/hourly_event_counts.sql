SELECT
    date_trunc('hour', event_time) AS hour_start,
    count(*) FILTER (event_type = 'product_view') AS view_count,
    count(*) FILTER (event_type = 'add_to_cart') AS cart_count,
    count(*) FILTER (event_type = 'purchase') AS purchase_count,
    count(*) FILTER (event_type IS NULL) AS other_count
FROM silver_app_events
WHERE event_time IS NOT NULL
GROUP BY ALL
