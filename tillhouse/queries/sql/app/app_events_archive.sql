SELECT
    received_at::DATE AS archive_date, topic_partition, count(*) AS message_count,
    min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
    count(*) - count(payload) AS null_payloads, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM app_topic
GROUP BY ALL
