SELECT
    segment, priority, count(*) AS ticket_count, count(*) FILTER (ticket_status = 'Open') AS open_tickets,
    count(resolution_time_days) AS resolved_tickets,
    sum(round(100 * resolution_time_days)) / (100 * count(resolution_time_days)) AS mean_resolution_days,
    max(resolution_time_days) AS max_resolution_days
FROM fact_support_tickets t
LEFT JOIN dim_customer c
    ON c.customer_id = t.customer_id AND start_at <= t.created_at AND t.created_at < coalesce(end_at, 'infinity')
GROUP BY ALL
