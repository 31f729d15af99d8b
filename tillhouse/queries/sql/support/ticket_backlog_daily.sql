WITH tickets AS (
    SELECT
        created_at::DATE AS opening,
        CASE WHEN ticket_status = 'Closed' THEN greatest(created_at, updated_at)::DATE END AS closing
    FROM fact_support_tickets
    WHERE created_at IS NOT NULL
),
days AS (
    SELECT unnest(generate_series(min(opening), max(greatest(opening, closing)), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM tickets
),
counted AS (
    SELECT
        calendar_date,
        (SELECT count(*) FROM tickets WHERE opening = calendar_date) AS opened,
        (SELECT count(*) FROM tickets WHERE closing = calendar_date) AS closed
    FROM days
)
SELECT *, sum(opened - closed) OVER (ORDER BY calendar_date)::BIGINT AS backlog FROM counted
