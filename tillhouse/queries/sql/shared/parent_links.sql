-- One row per record and foreign key, with what is known about the parent.
SELECT
    'orders' AS entity, order_id AS record_id, 'customers' AS parent_entity, customer_id AS parent_id,
    EXISTS (SELECT 1 FROM silver_customers WHERE customer_id = r.customer_id) AS parent_kept,
    (SELECT min(ingested_at) FROM raw_orders WHERE order_id = r.order_id) AS arrived_at,
    (SELECT min(ingested_at) FROM raw_customers WHERE customer_id = r.customer_id) AS parent_arrived_at
FROM latest_orders r
UNION ALL
SELECT
    'support_tickets' AS entity, ticket_id AS record_id, 'customers' AS parent_entity, customer_id AS parent_id,
    EXISTS (SELECT 1 FROM silver_customers WHERE customer_id = r.customer_id) AS parent_kept,
    (SELECT min(ingested_at) FROM raw_support_tickets WHERE ticket_id = r.ticket_id) AS arrived_at,
    (SELECT min(ingested_at) FROM raw_customers WHERE customer_id = r.customer_id) AS parent_arrived_at
FROM latest_support_tickets r
UNION ALL
SELECT
    'order_items' AS entity, order_item_id AS record_id, 'orders' AS parent_entity, order_id AS parent_id,
    EXISTS (SELECT 1 FROM silver_orders WHERE order_id = r.order_id) AS parent_kept,
    (SELECT min(ingested_at) FROM raw_order_items WHERE order_item_id = r.order_item_id) AS arrived_at,
    (SELECT min(ingested_at) FROM raw_orders WHERE order_id = r.order_id) AS parent_arrived_at
FROM latest_order_items r
UNION ALL
SELECT
    'order_items' AS entity, order_item_id AS record_id, 'products' AS parent_entity, product_id AS parent_id,
    EXISTS (SELECT 1 FROM silver_products WHERE product_id = r.product_id) AS parent_kept,
    (SELECT min(ingested_at) FROM raw_order_items WHERE order_item_id = r.order_item_id) AS arrived_at,
    (SELECT min(ingested_at) FROM raw_products WHERE product_id = r.product_id) AS parent_arrived_at
FROM latest_order_items r
UNION ALL
SELECT
    'payments' AS entity, payment_id AS record_id, 'orders' AS parent_entity, order_id AS parent_id,
    EXISTS (SELECT 1 FROM silver_orders WHERE order_id = r.order_id) AS parent_kept,
    (SELECT min(ingested_at) FROM raw_payments WHERE payment_id = r.payment_id) AS arrived_at,
    (SELECT min(ingested_at) FROM raw_orders WHERE order_id = r.order_id) AS parent_arrived_at
FROM latest_payments r
