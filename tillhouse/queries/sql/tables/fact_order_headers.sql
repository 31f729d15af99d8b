SELECT
    order_id, o.customer_id,
    coalesce(year(order_date) * 10000 + month(order_date) * 100 + day(order_date), -1)::INT AS order_date_sk,
    order_date, channel, status AS order_status, total_amount,
    start_at AS version_start_at, segment, city, country
FROM silver_orders o
LEFT JOIN dim_customer c
    ON c.customer_id = o.customer_id AND start_at <= order_date AND order_date < coalesce(end_at, 'infinity')
