SELECT *, change_count / sum(change_count) OVER (PARTITION BY year, last_segment) AS change_share
FROM (
    SELECT
        year(change_date)::INT AS year, last_segment, new_segment,
        count(*) AS change_count, count(DISTINCT customer_id) AS customer_count
    FROM customer_segment_changes
    GROUP BY ALL
)
