WITH texts(entity, column_name, kind, raw_value) AS (
    SELECT 'customers', 'country', 'country', country FROM raw_customers
    UNION ALL SELECT 'customers', 'segment', 'segment', segment FROM raw_customers
    UNION ALL SELECT 'products', 'category', 'category', category FROM raw_products
    UNION ALL SELECT 'products', 'status', 'product_status', status FROM raw_products
    UNION ALL SELECT 'orders', 'channel', 'channel', channel FROM raw_orders
    UNION ALL SELECT 'orders', 'status', 'order_status', status FROM raw_orders
    UNION ALL SELECT 'payments', 'payment_method', 'payment_method', payment_method FROM raw_payments
    UNION ALL SELECT 'payments', 'status', 'payment_status', status FROM raw_payments
    UNION ALL SELECT 'support_tickets', 'status', 'ticket_status', status FROM raw_support_tickets
    UNION ALL SELECT 'support_tickets', 'priority', 'priority', priority FROM raw_support_tickets
),
spelled AS (
    SELECT *,
        if(kind IN ('channel', 'payment_method', 'ticket_status'), replace(raw_value, '_', ' '), raw_value) AS spaced,
        array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(lower(trim(raw_value, ' ')), ' ')], ' ') AS titled
    FROM texts
    WHERE raw_value IS NOT NULL
),
cleaned AS (
    SELECT *, coalesce(term, if(kind IN ('country', 'category'), titled, NULL)) AS cleaned_value
    FROM spelled
    LEFT JOIN vocabulary_terms ON vocabulary = kind AND spelling = lower(trim(spaced, ' '))
)
SELECT entity, column_name, raw_value, cleaned_value, count(*) AS row_count
FROM cleaned
WHERE CASE kind
    WHEN 'country' THEN cleaned_value NOT IN ('Peru', 'Colombia', 'Mexico', 'Chile', 'Argentina')
    WHEN 'category' THEN
        cleaned_value NOT IN ('Deportes', 'Juguetes', 'Electrónica', 'Hogar', 'Moda', 'Belleza', 'Libros')
    ELSE cleaned_value IS NULL
END
GROUP BY ALL
