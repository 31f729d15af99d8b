SELECT
    ticket_id, customer_id,
    coalesce(year(created_at) * 10000 + month(created_at) * 100 + day(created_at), -1)::INT AS created_date_sk,
    created_at, updated_at, subject, status AS ticket_status, priority,
    -- A hundredth of a day is 864 seconds.
    CASE WHEN status = 'Closed' THEN sign(seconds) * ((abs(seconds) + 432) // 864) / 100 END::DOUBLE
        AS resolution_time_days
FROM (
    SELECT *, date_sub('second', date_trunc('second', created_at), date_trunc('second', updated_at)) AS seconds
    FROM silver_support_tickets
)
