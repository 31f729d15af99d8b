SELECT * EXCLUDE (rescued_data)
FROM latest_order_items
WHERE quantity > 0
  AND product_id IN (SELECT product_id FROM raw_products)
  AND order_id IN (SELECT order_id FROM silver_orders)
