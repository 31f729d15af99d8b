SELECT event_id, e.customer_id, e.product_id, event_time, order_id, order_date
FROM silver_app_events e
LEFT JOIN fact_orders f
    ON f.customer_id = e.customer_id AND f.product_id = e.product_id
   AND order_date BETWEEN event_time - INTERVAL 10 MINUTE AND event_time + INTERVAL 10 MINUTE
WHERE event_type = 'purchase'
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY abs(epoch_us(order_date) - epoch_us(event_time)), order_id
) = 1
