WITH usable AS (
    SELECT * FROM silver_app_events
    WHERE session_id IS NOT NULL AND product_id IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL
),
views AS (
    SELECT session_id, product_id, min(event_time) FILTER (event_type = 'product_view') AS viewed_at
    FROM usable
    GROUP BY session_id, product_id
),
carts AS (
    SELECT *, (
        SELECT min(event_time) FROM usable
        WHERE session_id = s.session_id AND product_id = s.product_id
          AND event_type = 'add_to_cart' AND event_time >= viewed_at
    ) AS carted_at
    FROM views s
),
purchases AS (
    SELECT *, (
        SELECT min(event_time) FROM usable
        WHERE session_id = s.session_id AND product_id = s.product_id
          AND event_type = 'purchase' AND event_time >= carted_at
    ) AS purchased_at
    FROM carts s
)
SELECT
    product_id, product_name, category, count(*) AS viewed, count(carted_at) AS carted,
    count(purchased_at) AS purchased, carted - purchased AS abandoned, purchased / viewed AS conversion
FROM purchases
LEFT JOIN dim_product USING (product_id)
WHERE viewed_at IS NOT NULL
GROUP BY product_id, product_name, category
