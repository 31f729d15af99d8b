SELECT
    entity, record_id, parent_entity, parent_id,
    CASE
        WHEN parent_id IS NULL THEN 'null_key'
        WHEN parent_arrived_at IS NOT NULL THEN 'parent_dropped'
        ELSE 'unknown_parent'
    END AS reason
FROM parent_links
WHERE NOT parent_kept
