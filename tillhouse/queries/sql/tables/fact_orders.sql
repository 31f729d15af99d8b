SELECT
    order_item_id, order_id, customer_id, product_id,
    coalesce(year(order_date) * 10000 + month(order_date) * 100 + day(order_date), -1)::INT AS order_date_sk,
    order_date, channel, status AS order_status, quantity, unit_price AS historical_unit_price,
    (quantity * unit_price::DECIMAL(22, 2))::DECIMAL(22, 2) AS line_total_amount,
    total_amount AS order_total_amount, o.created_at
FROM silver_order_items
JOIN silver_orders o USING (order_id)
