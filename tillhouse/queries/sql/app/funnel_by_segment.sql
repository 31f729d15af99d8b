SELECT
    if(s.customer_id IS NULL, 'anonymous', coalesce(segment, 'unknown')) AS audience,
    count(*) AS viewed, count(carted_at) AS carted, count(purchased_at) AS purchased, purchased / viewed AS conversion
FROM session_funnel s
LEFT JOIN dim_customer c
    ON c.customer_id = s.customer_id AND start_at <= viewed_at AND viewed_at < coalesce(end_at, 'infinity')
WHERE viewed_at IS NOT NULL
GROUP BY audience
