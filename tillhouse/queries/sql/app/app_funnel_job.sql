WITH all_copies AS (
    SELECT * FROM raw_app_events
    UNION ALL
    SELECT event_id, event_type, customer_id, product_id, session_id, event_time, channel, received_at
    FROM app_events_ingest
),
winners AS (
    SELECT
        event_id,
        (SELECT term FROM vocabulary_terms
         WHERE vocabulary = 'event_type' AND spelling = lower(trim(replace(event_type, '_', ' '), ' '))) AS event_type,
        customer_id, product_id, session_id, event_time, channel, ingested_at
    FROM (
        SELECT * FROM all_copies WHERE event_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY event_id
            ORDER BY ingested_at DESC, event_type DESC, customer_id DESC, product_id DESC, session_id DESC,
                     event_time DESC, channel DESC
        ) = 1
    )
),
usable AS (
    SELECT * FROM winners
    WHERE session_id IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL
),
views AS (
    SELECT session_id, min(event_time) FILTER (event_type = 'product_view') AS viewed_at
    FROM usable
    GROUP BY session_id
),
carts AS (
    SELECT *, (
        SELECT min(event_time) FROM usable
        WHERE session_id = s.session_id
          AND event_type = 'add_to_cart' AND event_time >= viewed_at
    ) AS carted_at
    FROM views s
),
purchases AS (
    SELECT *, (
        SELECT min(event_time) FROM usable
        WHERE session_id = s.session_id
          AND event_type = 'purchase' AND event_time >= carted_at
    ) AS purchased_at
    FROM carts s
)
SELECT
    viewed_at::DATE AS view_date, count(*) AS viewed, count(carted_at) AS carted,
    count(purchased_at) AS purchased, purchased / viewed AS conversion
FROM purchases
WHERE viewed_at IS NOT NULL
GROUP BY view_date
