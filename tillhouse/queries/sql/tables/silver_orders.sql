SELECT
    order_id, customer_id, order_date,
    (SELECT term FROM vocabulary_terms
     WHERE vocabulary = 'channel' AND spelling = lower(trim(replace(channel, '_', ' '), ' '))) AS channel,
    (SELECT term FROM vocabulary_terms
     WHERE vocabulary = 'order_status' AND spelling = lower(trim(status, ' '))) AS status,
    total_amount, created_at, updated_at, ingested_at
FROM latest_orders
WHERE customer_id IN (SELECT customer_id FROM raw_customers)
