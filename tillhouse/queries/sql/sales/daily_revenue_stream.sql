SELECT order_date_sk, channel, count(*) AS order_count, sum(total_amount) AS revenue
FROM fact_order_headers
GROUP BY ALL
