SELECT email, count(*) AS customer_count, min(customer_id) AS first_customer_id, max(customer_id) AS last_customer_id
FROM dim_customer_current
WHERE email IS NOT NULL
GROUP BY email
HAVING count(*) > 1
