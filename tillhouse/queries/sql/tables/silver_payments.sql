SELECT
    payment_id, order_id,
    (SELECT term FROM vocabulary_terms
     WHERE vocabulary = 'payment_method' AND spelling = lower(trim(replace(payment_method, '_', ' '), ' '))) AS payment_method,
    amount,
    (SELECT term FROM vocabulary_terms
     WHERE vocabulary = 'payment_status' AND spelling = lower(trim(p.status, ' '))) AS status,
    payment_date, p.created_at, p.updated_at,
    row_number() OVER (PARTITION BY order_id ORDER BY p.created_at NULLS FIRST, payment_id)::INT
        AS payment_attempt_number,
    (amount - total_amount NOT BETWEEN -0.01 AND 0.01) IS TRUE AS amount_mismatch_flag,
    p.ingested_at
FROM latest_payments p
JOIN silver_orders USING (order_id)
