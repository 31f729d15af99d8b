SELECT country, count(*) AS customer_count FROM dim_customer_current GROUP BY ALL
