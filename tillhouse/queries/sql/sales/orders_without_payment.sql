SELECT order_id, customer_id, order_date, channel, status, total_amount
FROM silver_orders
WHERE order_id NOT IN (SELECT order_id FROM silver_payments)
