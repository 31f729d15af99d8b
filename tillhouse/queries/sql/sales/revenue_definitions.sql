SELECT
    channel,
    sum(total_amount) AS order_revenue,
    sum(total_amount) FILTER (is_sold) AS dashboard_revenue,
    sum(total_amount) FILTER (is_sold AND status IS DISTINCT FROM 'Cancelled') AS uncancelled_revenue,
    (SELECT sum(line_total_amount) FROM fact_orders WHERE channel IS NOT DISTINCT FROM o.channel) AS line_revenue,
    (SELECT sum(order_total_amount) FROM fact_orders WHERE channel IS NOT DISTINCT FROM o.channel)
        AS repeated_total_revenue
FROM (SELECT *, order_id IN (SELECT order_id FROM fact_orders) AS is_sold FROM silver_orders) o
GROUP BY channel
