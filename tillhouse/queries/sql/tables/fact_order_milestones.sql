WITH states AS (
    SELECT order_id, term, updated_at
    FROM raw_orders
    JOIN vocabulary_terms ON vocabulary = 'order_status' AND spelling = lower(trim(status, ' '))
    UNION ALL
    SELECT p.order_id, term, r.updated_at
    FROM raw_payments r
    JOIN silver_payments p USING (payment_id)
    JOIN vocabulary_terms ON vocabulary = 'payment_status' AND spelling = lower(trim(r.status, ' '))
),
milestones AS (
    SELECT
        order_id,
        min(updated_at) FILTER (term = 'Approved') AS paid_at,
        min(updated_at) FILTER (term = 'Shipped') AS shipped_at,
        min(updated_at) FILTER (term = 'Completed') AS completed_at,
        min(updated_at) FILTER (term = 'Cancelled') AS cancelled_at,
        min(updated_at) FILTER (term = 'Refunded') AS refunded_at
    FROM states
    GROUP BY order_id
)
SELECT
    order_id, customer_id, channel, order_date, status AS order_status,
    paid_at, shipped_at, completed_at, cancelled_at, refunded_at,
    (epoch_us(paid_at) - epoch_us(order_date)) / 1e6 / 3600 AS hours_to_pay,
    (epoch_us(shipped_at) - epoch_us(order_date)) / 1e6 / 3600 AS hours_to_ship,
    (epoch_us(completed_at) - epoch_us(order_date)) / 1e6 / 3600 AS hours_to_complete
FROM silver_orders
LEFT JOIN milestones USING (order_id)
