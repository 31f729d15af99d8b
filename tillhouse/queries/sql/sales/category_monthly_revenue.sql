SELECT
    year, month, category, country, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    sum(quantity)::BIGINT AS units, sum(line_total_amount) AS line_revenue
FROM described_lines
LEFT JOIN dim_customer_current USING (customer_id)
GROUP BY ALL
