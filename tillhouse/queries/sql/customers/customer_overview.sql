SELECT
    customer_id, segment, country,
    (SELECT count(*) FROM silver_orders WHERE customer_id = c.customer_id) AS order_count,
    (SELECT coalesce(sum(total_amount), 0) FROM silver_orders WHERE customer_id = c.customer_id) AS revenue,
    (SELECT min(order_date) FROM silver_orders WHERE customer_id = c.customer_id) AS first_order_at,
    (SELECT max(order_date) FROM silver_orders WHERE customer_id = c.customer_id) AS last_order_at,
    (SELECT coalesce(sum(amount), 0) FROM fact_payments JOIN silver_orders USING (order_id)
     WHERE customer_id = c.customer_id AND payment_status = 'Approved') AS approved_amount,
    (SELECT count(*) FROM fact_support_tickets WHERE customer_id = c.customer_id) AS ticket_count,
    (SELECT count(*) FROM fact_support_tickets
     WHERE customer_id = c.customer_id AND ticket_status = 'Open') AS open_tickets,
    (SELECT count(*) FROM customer_segment_changes WHERE customer_id = c.customer_id) AS segment_changes
FROM dim_customer_current c
