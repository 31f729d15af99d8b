SELECT
    customer_id, full_name, segment AS last_segment, lead(segment) OVER by_start AS new_segment,
    start_at AS start_date, lead(start_at) OVER by_start AS end_date, lead(start_at) OVER by_start AS change_date
FROM dim_customer
WHERE segment IS NOT NULL
WINDOW by_start AS (PARTITION BY customer_id ORDER BY start_at)
QUALIFY last_segment <> new_segment
