WITH null_counts AS (
    SELECT 'dim_customer' AS table_name, (SELECT count(*) FROM dim_customer) AS row_count, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM dim_customer) ON COLUMNS(*))
    UNION ALL
    SELECT 'dim_customer_current' AS table_name, (SELECT count(*) FROM dim_customer_current) AS row_count, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM dim_customer_current) ON COLUMNS(*))
    UNION ALL
    SELECT 'dim_product' AS table_name, (SELECT count(*) FROM dim_product) AS row_count, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM dim_product) ON COLUMNS(*))
    UNION ALL
    SELECT 'dim_date' AS table_name, (SELECT count(*) FROM dim_date) AS row_count, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM dim_date) ON COLUMNS(*))
    UNION ALL
    SELECT 'fact_orders' AS table_name, (SELECT count(*) FROM fact_orders) AS row_count, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM fact_orders) ON COLUMNS(*))
    UNION ALL
    SELECT 'fact_payments' AS table_name, (SELECT count(*) FROM fact_payments) AS row_count, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM fact_payments) ON COLUMNS(*))
    UNION ALL
    SELECT 'fact_support_tickets' AS table_name, (SELECT count(*) FROM fact_support_tickets) AS row_count, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM fact_support_tickets) ON COLUMNS(*))
    UNION ALL
    SELECT 'customer_segment_changes' AS table_name, (SELECT count(*) FROM customer_segment_changes) AS row_count, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM customer_segment_changes) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, row_count, value AS null_count FROM null_counts
