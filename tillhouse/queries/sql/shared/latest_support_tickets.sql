SELECT *
FROM raw_support_tickets
WHERE ticket_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ticket_id
    ORDER BY ingested_at DESC, updated_at DESC, customer_id DESC, subject DESC, body DESC, status DESC,
             priority DESC, created_at DESC
) = 1
