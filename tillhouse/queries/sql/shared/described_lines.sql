SELECT f.*, d.year, d.month, p.product_name, p.category
FROM fact_orders f
LEFT JOIN dim_date d ON d.date_sk = f.order_date_sk
LEFT JOIN dim_product p USING (product_id)
