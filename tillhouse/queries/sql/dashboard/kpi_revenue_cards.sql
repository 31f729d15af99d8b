SELECT
    sum(order_total_amount) AS total_revenue,
    count(*) AS order_count,
    sum(order_total_amount)::DOUBLE / count(*) AS average_order_value
FROM sold_orders
