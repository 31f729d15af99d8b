SELECT
    grouping(year) = 0 AS by_year, grouping(channel) = 0 AS by_channel, grouping(category) = 0 AS by_category,
    year, channel, category,
    count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
    sum(quantity)::BIGINT AS units, sum(line_total_amount) AS line_revenue
FROM described_lines
GROUP BY CUBE (year, channel, category)
HAVING count(*) > 0
