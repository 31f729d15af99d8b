SELECT * EXCLUDE (signup_date, created_at)
FROM dim_customer
WHERE start_at <= '2026-01-01'
QUALIFY start_at = max(start_at) OVER (PARTITION BY customer_id)
