WITH old_orders AS (
    SELECT * FROM raw_orders WHERE ingested_at < '2026-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY ingested_at DESC, updated_at DESC, customer_id DESC, order_date DESC, channel DESC, status DESC,
                 total_amount DESC, created_at DESC
    ) = 1
),
old_lines AS (
    SELECT * FROM raw_order_items WHERE ingested_at < '2026-01-01' AND order_item_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_item_id
        ORDER BY ingested_at DESC, order_id DESC, product_id DESC, quantity DESC, unit_price DESC, created_at DESC
    ) = 1
),
old_fact AS (
    SELECT
        order_item_id, order_id, customer_id, product_id,
        coalesce(year(order_date) * 10000 + month(order_date) * 100 + day(order_date), -1)::INT AS order_date_sk,
        order_date,
        (SELECT term FROM vocabulary_terms
         WHERE vocabulary = 'channel' AND spelling = lower(trim(replace(channel, '_', ' '), ' '))) AS channel,
        (SELECT term FROM vocabulary_terms
         WHERE vocabulary = 'order_status' AND spelling = lower(trim(status, ' '))) AS order_status,
        quantity, unit_price AS historical_unit_price,
        (quantity * unit_price::DECIMAL(22, 2))::DECIMAL(22, 2) AS line_total_amount,
        total_amount AS order_total_amount, o.created_at
    FROM old_lines
    JOIN old_orders o USING (order_id)
    WHERE quantity > 0
      AND customer_id IN (SELECT customer_id FROM raw_customers WHERE ingested_at < '2026-01-01')
      AND product_id IN (SELECT product_id FROM raw_products WHERE ingested_at < '2026-01-01')
),
changed AS (
    SELECT *, if(order_item_id IN (SELECT order_item_id FROM old_fact), 'update', 'insert') AS change_type
    FROM (SELECT * FROM fact_orders EXCEPT SELECT * FROM old_fact)
    UNION ALL
    SELECT *, 'delete' FROM old_fact WHERE order_item_id NOT IN (SELECT order_item_id FROM fact_orders)
)
SELECT
    order_item_id, change_type, order_id, customer_id, product_id, order_date_sk, channel, order_status,
    quantity, line_total_amount, order_total_amount
FROM changed
