SELECT
    member.key AS field_name, min(received_at) AS first_received_at,
    count(*) FILTER (member.type <> 'NULL') AS filled_count,
    (SELECT count(*) FROM app_topic) - count(*) FILTER (member.type <> 'NULL') AS null_count
FROM topic_objects, json_each(object) AS member
WHERE member.key NOT IN ('event_id', 'event_type', 'customer_id', 'product_id', 'session_id', 'timestamp', 'channel')
GROUP BY member.key
