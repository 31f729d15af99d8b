WITH first_attempts AS (
    SELECT
        payment_method, status,
        (SELECT count(*) FROM silver_payments b WHERE b.order_id = a.order_id) AS attempts,
        order_id IN (SELECT order_id FROM silver_payments WHERE status = 'Approved') AS has_approval
    FROM silver_payments a
    WHERE payment_attempt_number = 1
)
SELECT
    payment_method AS first_method, count(*) AS order_count,
    count(*) FILTER (attempts > 1) AS retried_orders,
    count(*) FILTER (status = 'Failed') AS first_failed,
    count(*) FILTER (status = 'Failed' AND has_approval) AS recovered,
    max(attempts)::INT AS max_attempts,
    recovered / nullif(first_failed, 0) AS recovery_rate
FROM first_attempts
GROUP BY payment_method
