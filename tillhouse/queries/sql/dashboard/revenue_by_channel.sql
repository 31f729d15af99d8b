SELECT channel, sum(order_total_amount) AS revenue, count(*) AS order_count FROM sold_orders GROUP BY ALL
