SELECT
    ingested_at, count(*) AS rows_read, count(customer_id) AS kept_rows,
    count(*) - count(customer_id) AS dropped_rows,
    count(*) FILTER (NOT regexp_matches(email, '(?s)@.*[.]')) AS bad_email_rows
FROM cleaned_customers
GROUP BY ALL
