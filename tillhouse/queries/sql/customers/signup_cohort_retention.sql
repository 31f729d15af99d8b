WITH members AS (
    SELECT
        customer_id, date_trunc('month', signup_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM dim_customer_current
    WHERE signup_date IS NOT NULL
),
cells AS (
    SELECT
        cohort_month, cohort_size, customer_id, total_amount,
        (year(order_date) - year(cohort_month)) * 12 + month(order_date) - month(cohort_month) AS age
    FROM members
    JOIN silver_orders USING (customer_id)
    WHERE order_date IS NOT NULL
    UNION ALL
    SELECT cohort_month, cohort_size, NULL, NULL, 0 FROM members
)
SELECT
    cohort_month, age::INT AS months_since_signup, cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    count(customer_id) AS order_count,
    coalesce(sum(total_amount), 0) AS revenue,
    active_customers / cohort_size AS retention
FROM cells
GROUP BY cohort_month, age, cohort_size
