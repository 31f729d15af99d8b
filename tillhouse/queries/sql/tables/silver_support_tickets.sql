SELECT
    ticket_id, customer_id, subject, body,
    (SELECT term FROM vocabulary_terms
     WHERE vocabulary = 'ticket_status' AND spelling = lower(trim(replace(status, '_', ' '), ' '))) AS status,
    (SELECT term FROM vocabulary_terms
     WHERE vocabulary = 'priority' AND spelling = lower(trim(priority, ' '))) AS priority,
    created_at, updated_at, ingested_at
FROM latest_support_tickets
WHERE customer_id IN (SELECT customer_id FROM raw_customers)
