SELECT *
FROM (VALUES
    ('customers', 'customer_id', 'BIGINT', true),
    ('customers', 'full_name', 'VARCHAR', false),
    ('customers', 'email', 'VARCHAR', false),
    ('customers', 'phone', 'VARCHAR', false),
    ('customers', 'city', 'VARCHAR', false),
    ('customers', 'country', 'VARCHAR', false),
    ('customers', 'segment', 'VARCHAR', false),
    ('customers', 'signup_date', 'DATE', false),
    ('customers', 'created_at', 'TIMESTAMP', false),
    ('customers', 'updated_at', 'TIMESTAMP', false),
    ('products', 'product_id', 'BIGINT', true),
    ('products', 'sku', 'VARCHAR', false),
    ('products', 'product_name', 'VARCHAR', false),
    ('products', 'category', 'VARCHAR', false),
    ('products', 'description', 'VARCHAR', false),
    ('products', 'unit_price', 'DECIMAL(10,2)', false),
    ('products', 'status', 'VARCHAR', false),
    ('products', 'created_at', 'TIMESTAMP', false),
    ('products', 'updated_at', 'TIMESTAMP', false),
    ('orders', 'order_id', 'BIGINT', true),
    ('orders', 'customer_id', 'BIGINT', false),
    ('orders', 'order_date', 'TIMESTAMP', false),
    ('orders', 'channel', 'VARCHAR', false),
    ('orders', 'status', 'VARCHAR', false),
    ('orders', 'total_amount', 'DECIMAL(12,2)', false),
    ('orders', 'created_at', 'TIMESTAMP', false),
    ('orders', 'updated_at', 'TIMESTAMP', false),
    ('order_items', 'order_item_id', 'BIGINT', true),
    ('order_items', 'order_id', 'BIGINT', false),
    ('order_items', 'product_id', 'BIGINT', false),
    ('order_items', 'quantity', 'INT', false),
    ('order_items', 'unit_price', 'DECIMAL(10,2)', false),
    ('order_items', 'created_at', 'TIMESTAMP', false),
    ('payments', 'payment_id', 'BIGINT', true),
    ('payments', 'order_id', 'BIGINT', false),
    ('payments', 'payment_method', 'VARCHAR', false),
    ('payments', 'amount', 'DECIMAL(12,2)', false),
    ('payments', 'status', 'VARCHAR', false),
    ('payments', 'payment_date', 'TIMESTAMP', false),
    ('payments', 'created_at', 'TIMESTAMP', false),
    ('payments', 'updated_at', 'TIMESTAMP', false),
    ('support_tickets', 'ticket_id', 'BIGINT', true),
    ('support_tickets', 'customer_id', 'BIGINT', false),
    ('support_tickets', 'subject', 'VARCHAR', false),
    ('support_tickets', 'body', 'VARCHAR', false),
    ('support_tickets', 'status', 'VARCHAR', false),
    ('support_tickets', 'priority', 'VARCHAR', false),
    ('support_tickets', 'created_at', 'TIMESTAMP', false),
    ('support_tickets', 'updated_at', 'TIMESTAMP', false)
) AS declared(entity, column_name, declared_type, is_id)
