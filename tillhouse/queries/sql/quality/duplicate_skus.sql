SELECT
    sku, count(*) AS product_count, count(*) FILTER (status = 'Active') AS active_count,
    min(product_id) AS first_product_id, max(product_id) AS last_product_id
FROM silver_products
WHERE sku IS NOT NULL
GROUP BY sku
HAVING count(*) > 1
