-- Every Bronze row of the six entities, with the value of its audit column.
SELECT 'customers' AS entity, customer_id AS id, updated_at AS audit_at, ingested_at FROM raw_customers
UNION ALL SELECT 'products', product_id, updated_at, ingested_at FROM raw_products
UNION ALL SELECT 'orders', order_id, updated_at, ingested_at FROM raw_orders
UNION ALL SELECT 'order_items', order_item_id, created_at, ingested_at FROM raw_order_items
UNION ALL SELECT 'payments', payment_id, updated_at, ingested_at FROM raw_payments
UNION ALL SELECT 'support_tickets', ticket_id, updated_at, ingested_at FROM raw_support_tickets
