SELECT month, month_name, sum(order_total_amount) AS revenue, count(*) AS order_count
FROM sold_orders
LEFT JOIN dim_date ON date_sk = order_date_sk
GROUP BY ALL
