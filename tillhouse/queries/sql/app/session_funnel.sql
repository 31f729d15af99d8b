WITH usable AS (
    SELECT * FROM silver_app_events
    WHERE session_id IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL
),
views AS (
    SELECT session_id, min(customer_id) AS customer_id, count(*) AS event_count,
        min(event_time) FILTER (event_type = 'product_view') AS viewed_at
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
SELECT *, list_count([viewed_at, carted_at, purchased_at])::INT AS steps_reached FROM purchases
