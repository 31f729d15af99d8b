SELECT DISTINCT order_id, order_date_sk, channel, order_total_amount FROM fact_orders
