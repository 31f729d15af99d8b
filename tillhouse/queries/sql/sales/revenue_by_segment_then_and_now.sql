SELECT
    h.segment AS segment_then, c.segment AS segment_now, count(*) AS order_count,
    count(DISTINCT customer_id) AS customer_count, sum(total_amount) AS revenue
FROM fact_order_headers h
LEFT JOIN dim_customer_current c USING (customer_id)
GROUP BY ALL
