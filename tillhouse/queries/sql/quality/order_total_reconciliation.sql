SELECT
    order_id, total_amount, count(order_item_id) AS line_count,
    sum(quantity * unit_price::DECIMAL(22, 2)) AS lines_amount,
    total_amount - lines_amount AS difference,
    CASE
        WHEN line_count = 0 THEN 'no_lines'
        WHEN total_amount IS NULL OR bool_or(unit_price IS NULL) THEN 'unknown'
        WHEN difference NOT BETWEEN -0.01 AND 0.01 THEN 'mismatch'
        ELSE 'match'
    END AS outcome
FROM silver_orders
LEFT JOIN silver_order_items USING (order_id)
GROUP BY order_id, total_amount
