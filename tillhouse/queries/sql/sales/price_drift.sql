SELECT
    product_id, sum(quantity)::BIGINT AS units, sum(line_total_amount) AS sold_amount,
    min(historical_unit_price) AS min_price, max(historical_unit_price) AS max_price,
    sold_amount::DOUBLE / units AS mean_price, current_unit_price,
    (units * current_unit_price - sold_amount)::DECIMAL(38, 2) AS revaluation
FROM fact_orders
JOIN dim_product USING (product_id)
WHERE historical_unit_price > 0
GROUP BY product_id, current_unit_price
