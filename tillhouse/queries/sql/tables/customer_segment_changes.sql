SELECT
    a.customer_id, a.full_name, a.segment AS last_segment, b.segment AS new_segment,
    a.start_at AS start_date, a.end_at AS end_date, b.start_at AS change_date
FROM dim_customer a
JOIN dim_customer b ON a.customer_id = b.customer_id AND a.end_at = b.start_at
WHERE a.segment <> b.segment
