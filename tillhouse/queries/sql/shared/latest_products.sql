SELECT *
FROM raw_products
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY ingested_at DESC, updated_at DESC, sku DESC, product_name DESC, category DESC, description DESC,
             unit_price DESC, status DESC, created_at DESC
) = 1
