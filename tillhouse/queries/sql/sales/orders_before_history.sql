SELECT o.* EXCLUDE (version_start_at, segment, city, country), start_at AS version_start_at, c.segment, c.city, c.country
FROM fact_order_headers o
JOIN (SELECT * FROM dim_customer QUALIFY start_at = min(start_at) OVER (PARTITION BY customer_id)) c
    ON c.customer_id = o.customer_id AND order_date < start_at
