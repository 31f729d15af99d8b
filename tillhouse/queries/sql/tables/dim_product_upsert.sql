SELECT
    product_id, sku, product_name, category, description, unit_price AS current_unit_price, status,
    created_at, updated_at, ingested_at AS last_ingested_at
FROM silver_products
