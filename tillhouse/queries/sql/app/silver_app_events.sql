SELECT
    event_id,
    (SELECT term FROM vocabulary_terms
     WHERE vocabulary = 'event_type' AND spelling = lower(trim(replace(event_type, '_', ' '), ' '))) AS event_type,
    customer_id, product_id, session_id, event_time, channel, ingested_at
FROM (
    SELECT * FROM raw_app_events WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY ingested_at DESC, event_type DESC, customer_id DESC, product_id DESC, session_id DESC,
                 event_time DESC, channel DESC
    ) = 1
)
