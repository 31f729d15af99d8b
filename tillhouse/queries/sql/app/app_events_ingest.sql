SELECT
    topic_partition, topic_offset, received_at,
    object ->> 'event_id' AS event_id,
    object ->> 'event_type' AS event_type,
    CASE WHEN json_type(object, '$.customer_id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(object ->> 'customer_id' AS BIGINT) END AS customer_id,
    CASE WHEN json_type(object, '$.product_id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(object ->> 'product_id' AS BIGINT) END AS product_id,
    object ->> 'session_id' AS session_id,
    CASE WHEN regexp_full_match(object ->> 'timestamp', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z')
        THEN try_cast(rtrim(object ->> 'timestamp', 'Z') AS TIMESTAMP) END AS event_time,
    object ->> 'channel' AS channel,
    object IS NULL AS is_malformed
FROM topic_objects
