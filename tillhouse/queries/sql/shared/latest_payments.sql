SELECT *
FROM raw_payments
WHERE payment_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY payment_id
    ORDER BY ingested_at DESC, updated_at DESC, order_id DESC, payment_method DESC, amount DESC, status DESC,
             payment_date DESC, created_at DESC
) = 1
