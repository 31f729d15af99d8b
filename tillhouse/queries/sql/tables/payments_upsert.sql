SELECT
    payment_id, order_id,
    (SELECT term FROM vocabulary_terms
     WHERE vocabulary = 'payment_method' AND spelling = lower(trim(replace(payment_method, '_', ' '), ' '))) AS payment_method,
    amount,
    (SELECT term FROM vocabulary_terms
     WHERE vocabulary = 'payment_status' AND spelling = lower(trim(status, ' '))) AS status,
    payment_date, created_at, updated_at, ingested_at
FROM (
    SELECT * FROM raw_payments WHERE payment_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY payment_id
        ORDER BY updated_at DESC, ingested_at DESC, order_id DESC, payment_method DESC, amount DESC, status DESC,
                 payment_date DESC, created_at DESC
    ) = 1
)
