SELECT
    payment_id, order_id,
    coalesce(year(payment_date) * 10000 + month(payment_date) * 100 + day(payment_date), -1)::INT AS payment_date_sk,
    payment_date, payment_method, amount, status AS payment_status, created_at
FROM silver_payments
