SELECT
    entity, delay_days, count(*) AS version_count,
    sum(count(*)) OVER (PARTITION BY entity ORDER BY delay_days) / sum(count(*)) OVER (PARTITION BY entity)
        AS share_arrived
FROM (
    SELECT entity, (min(ingested_at)::DATE - audit_at::DATE)::INT AS delay_days
    FROM audited_rows
    WHERE id IS NOT NULL AND audit_at IS NOT NULL
    GROUP BY entity, id, audit_at
)
GROUP BY entity, delay_days
