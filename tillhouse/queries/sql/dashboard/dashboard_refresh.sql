SELECT *
FROM (
    SELECT 'total_revenue', NULL, total_revenue::DOUBLE FROM kpi_revenue_cards
    UNION ALL SELECT 'order_count', NULL, order_count::DOUBLE FROM kpi_revenue_cards
    UNION ALL SELECT 'average_order_value', NULL, average_order_value::DOUBLE FROM kpi_revenue_cards
    UNION ALL SELECT 'mean_resolution_days', NULL, mean_resolution_days::DOUBLE FROM kpi_support_cards
    UNION ALL SELECT 'open_tickets', NULL, open_tickets::DOUBLE FROM kpi_support_cards
    UNION ALL SELECT 'revenue_by_channel', channel::VARCHAR, revenue::DOUBLE FROM revenue_by_channel
    UNION ALL SELECT 'revenue_by_month', month::VARCHAR, revenue::DOUBLE FROM revenue_by_month
    UNION ALL SELECT 'revenue_by_year', year::VARCHAR, revenue::DOUBLE FROM revenue_by_year
    UNION ALL SELECT 'customers_by_country', country::VARCHAR, customer_count::DOUBLE FROM customers_by_country
    UNION ALL SELECT 'customers_by_segment', segment::VARCHAR, customer_count::DOUBLE FROM customers_by_segment
    UNION ALL SELECT 'top_products', product_name::VARCHAR, units::DOUBLE FROM top_products
    UNION ALL SELECT 'orders_by_category', category::VARCHAR, order_count::DOUBLE FROM orders_by_category
) AS stacked(measure, label, measure_value)
