SELECT entity, rule_name, on_violation, tested - failed AS passed, failed
FROM (
    SELECT 'customers', 'valid_customer_id', 'drop', count(*), count(*) FILTER (customer_id IS NULL)
        FROM cleaned_customers
    UNION ALL SELECT 'customers', 'valid_email_format', 'warn', count(*), count(*) FILTER (NOT regexp_matches(email, '(?s)@.*[.]'))
        FROM cleaned_customers
    UNION ALL SELECT 'products', 'valid_product_id', 'drop', count(*), count(*) FILTER (product_id IS NULL)
        FROM silver_products
    UNION ALL SELECT 'products', 'non_negative_price', 'warn', count(*), count(*) FILTER (unit_price < 0)
        FROM silver_products
    UNION ALL SELECT 'orders', 'valid_order_id', 'drop', count(*), count(*) FILTER (order_id IS NULL)
        FROM silver_orders
    UNION ALL SELECT 'orders', 'valid_customer_reference', 'warn', count(*), count(*) FILTER (customer_id IS NULL)
        FROM silver_orders
    UNION ALL SELECT 'orders', 'non_negative_total', 'warn', count(*), count(*) FILTER (total_amount < 0)
        FROM silver_orders
    UNION ALL SELECT 'order_items', 'valid_order_item_id', 'drop', count(*), count(*) FILTER (order_item_id IS NULL)
        FROM silver_order_items
    UNION ALL SELECT 'order_items', 'valid_quantity', 'drop', count(*), count(*) FILTER (coalesce(quantity, 0) <= 0)
        FROM silver_order_items
    UNION ALL SELECT 'order_items', 'valid_unit_price', 'warn', count(*), count(*) FILTER (unit_price <= 0)
        FROM silver_order_items
    UNION ALL SELECT 'payments', 'valid_payment_id', 'drop', count(*), count(*) FILTER (payment_id IS NULL)
        FROM silver_payments
    UNION ALL SELECT 'payments', 'valid_amount', 'warn', count(*), count(*) FILTER (amount < 0)
        FROM silver_payments
    UNION ALL SELECT 'support_tickets', 'valid_ticket_id', 'drop', count(*), count(*) FILTER (ticket_id IS NULL)
        FROM silver_support_tickets
) AS stacked(entity, rule_name, on_violation, tested, failed)
