WITH clocked AS (
    SELECT event_id, event_time, max(event_time) OVER (ORDER BY ingested_at) AS clock
    FROM raw_app_events
    WHERE event_id IS NOT NULL AND event_time IS NOT NULL
), spreads AS (
    SELECT max(clock - event_time) AS late_by, max(event_time) - min(event_time) AS apart FROM clocked GROUP BY event_id
)
SELECT
    delay_hours,
    (SELECT count(*) FROM spreads) AS event_count,
    (SELECT count(*) FROM spreads WHERE late_by >= to_hours(delay_hours)) AS late_events,
    (SELECT count(*) FROM spreads WHERE apart >= to_hours(delay_hours)) AS lingering_events
FROM (SELECT unnest([1, 6, 24, 72, 168]) AS delay_hours)
