SELECT *
FROM raw_order_items
WHERE order_item_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_item_id
    ORDER BY ingested_at DESC, order_id DESC, product_id DESC, quantity DESC, unit_price DESC, created_at DESC
) = 1
