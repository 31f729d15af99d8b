WITH counts(entity, bronze_rows, with_id, records, silver_rows) AS (
    SELECT 'customers', count(*), count(customer_id), count(customer_id),
        (SELECT count(*) FROM silver_customers) FROM raw_customers
    UNION ALL
    SELECT 'products', count(*), count(product_id), count(DISTINCT product_id),
        (SELECT count(*) FROM silver_products) FROM raw_products
    UNION ALL
    SELECT 'orders', count(*), count(order_id), count(DISTINCT order_id),
        (SELECT count(*) FROM silver_orders) FROM raw_orders
    UNION ALL
    SELECT 'order_items', count(*), count(order_item_id), count(DISTINCT order_item_id),
        (SELECT count(*) FROM silver_order_items) FROM raw_order_items
    UNION ALL
    SELECT 'payments', count(*), count(payment_id), count(DISTINCT payment_id),
        (SELECT count(*) FROM silver_payments) FROM raw_payments
    UNION ALL
    SELECT 'support_tickets', count(*), count(ticket_id), count(DISTINCT ticket_id),
        (SELECT count(*) FROM silver_support_tickets) FROM raw_support_tickets
),
orphans AS (
    SELECT entity, count(DISTINCT record_id) AS orphans FROM orphan_quarantine GROUP BY ALL
)
SELECT
    entity, bronze_rows, bronze_rows - with_id AS null_id_rows, with_id - records AS superseded_rows,
    coalesce(orphans, 0) AS orphan_rows, records - orphan_rows - silver_rows AS invalid_rows, silver_rows
FROM counts
LEFT JOIN orphans USING (entity)
