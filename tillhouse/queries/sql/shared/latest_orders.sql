SELECT *
FROM raw_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY ingested_at DESC, updated_at DESC, customer_id DESC, order_date DESC, channel DESC, status DESC,
             total_amount DESC, created_at DESC
) = 1
