SELECT
    sum(round(100 * resolution_time_days)) / (100 * count(resolution_time_days)) AS mean_resolution_days,
    count(resolution_time_days) AS resolved_tickets,
    count(*) FILTER (ticket_status = 'Open') AS open_tickets
FROM fact_support_tickets
