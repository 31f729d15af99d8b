WITH fact_keys(fact_table, dimension_table, key) AS (
    SELECT 'fact_orders', 'dim_date', order_date_sk FROM fact_orders
    UNION ALL SELECT 'fact_orders', 'dim_product', product_id FROM fact_orders
    UNION ALL SELECT 'fact_orders', 'dim_customer_current', customer_id FROM fact_orders
    UNION ALL SELECT 'fact_payments', 'dim_date', payment_date_sk FROM fact_payments
    UNION ALL SELECT 'fact_support_tickets', 'dim_date', created_date_sk FROM fact_support_tickets
    UNION ALL SELECT 'fact_support_tickets', 'dim_customer_current', customer_id FROM fact_support_tickets
),
looked_up AS (
    SELECT *, NOT CASE dimension_table
        WHEN 'dim_date' THEN key IN (SELECT date_sk FROM dim_date)
        WHEN 'dim_product' THEN key IN (SELECT product_id FROM dim_product)
        ELSE key IN (SELECT customer_id FROM dim_customer_current)
    END AS is_missing
    FROM fact_keys
)
SELECT
    fact_table, dimension_table, count(*) AS row_count,
    count(*) FILTER (is_missing AND key = -1) AS unknown_rows,
    count(*) FILTER (is_missing AND key <> -1) AS unmatched_rows,
    count(DISTINCT key) FILTER (is_missing AND key <> -1) AS unmatched_keys
FROM looked_up
GROUP BY ALL
