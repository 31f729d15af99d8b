SELECT *
FROM (
    SELECT 'silver_customers', count(*), count(DISTINCT customer_id), NULL FROM silver_customers
    UNION ALL SELECT 'silver_products', count(*), count(DISTINCT product_id), NULL FROM silver_products
    UNION ALL SELECT 'silver_orders', count(*), count(DISTINCT order_id), sum(total_amount) FROM silver_orders
    UNION ALL SELECT 'silver_order_items', count(*), count(DISTINCT order_item_id), NULL FROM silver_order_items
    UNION ALL SELECT 'silver_payments', count(*), count(DISTINCT payment_id), sum(amount) FROM silver_payments
    UNION ALL SELECT 'silver_support_tickets', count(*), count(DISTINCT ticket_id), NULL FROM silver_support_tickets
    UNION ALL SELECT 'dim_customer', count(*), count(DISTINCT customer_id), NULL FROM dim_customer
    UNION ALL SELECT 'dim_customer_current', count(*), count(DISTINCT customer_id), NULL FROM dim_customer_current
    UNION ALL SELECT 'dim_product', count(*), count(DISTINCT product_id), NULL FROM dim_product
    UNION ALL SELECT 'dim_date', count(*), count(DISTINCT date_sk), NULL FROM dim_date
    UNION ALL SELECT 'fact_orders', count(*), count(DISTINCT order_item_id), sum(line_total_amount) FROM fact_orders
    UNION ALL SELECT 'fact_payments', count(*), count(DISTINCT payment_id), sum(amount) FROM fact_payments
    UNION ALL SELECT 'fact_support_tickets', count(*), count(DISTINCT ticket_id), NULL FROM fact_support_tickets
    UNION ALL SELECT 'customer_segment_changes', count(*), count(DISTINCT customer_id), NULL FROM customer_segment_changes
) AS stacked(table_name, row_count, id_count, amount_total)
