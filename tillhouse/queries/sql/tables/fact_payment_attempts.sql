SELECT
    payment_id, f.order_id, payment_date_sk, f.payment_method, f.amount, payment_status, payment_attempt_number,
    count(*) OVER (PARTITION BY f.order_id) AS attempt_count,
    payment_attempt_number > 1 AS is_retry,
    payment_attempt_number = attempt_count AS is_last_attempt,
    lag(payment_status) OVER (PARTITION BY f.order_id ORDER BY payment_attempt_number) AS previous_status
FROM fact_payments f
JOIN silver_payments USING (payment_id)
