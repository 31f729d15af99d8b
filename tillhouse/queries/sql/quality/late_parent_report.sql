SELECT
    entity, parent_entity, count(record_id) AS record_count,
    count(*) FILTER (parent_arrived_at <= arrived_at) AS parent_on_time,
    count(*) FILTER (parent_arrived_at > arrived_at) AS parent_late,
    count(record_id) - count(parent_arrived_at) AS parent_missing,
    (max(parent_arrived_at::DATE - arrived_at::DATE) FILTER (parent_arrived_at > arrived_at))::INT AS max_wait_days
FROM (VALUES
    ('orders', 'customers'), ('support_tickets', 'customers'), ('order_items', 'orders'),
    ('order_items', 'products'), ('payments', 'orders')
) AS foreign_keys(entity, parent_entity)
LEFT JOIN parent_links USING (entity, parent_entity)
GROUP BY ALL
