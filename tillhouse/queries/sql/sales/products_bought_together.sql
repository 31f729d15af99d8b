WITH baskets AS (
    SELECT order_id, product_id, product_name, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM fact_orders)
    LEFT JOIN dim_product USING (product_id)
),
pairs AS (
    SELECT
        a.product_id, b.product_id AS other_product_id, a.product_name, b.product_name AS other_product_name,
        count(*) AS pair_orders, a.orders AS product_orders, b.orders AS other_product_orders
    FROM baskets a
    JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT *, pair_orders * (SELECT count(DISTINCT order_id) FROM baskets) / (product_orders * other_product_orders) AS lift
FROM pairs
WHERE pair_orders >= 2
