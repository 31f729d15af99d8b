WITH RECURSIVE links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM dim_customer_current a JOIN dim_customer_current b USING (email)
    UNION
    SELECT a.customer_id, b.customer_id
    FROM dim_customer_current a JOIN dim_customer_current b USING (phone)
),
reachable AS (
    SELECT one, other FROM links
    UNION
    SELECT reachable.one, links.other FROM reachable JOIN links ON links.one = reachable.other
)
SELECT one AS customer_id, min(other) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY one
HAVING count(*) > 1
