SELECT * EXCLUDE (signup_date, created_at) FROM dim_customer WHERE customer_id = 1
