SELECT * FROM cleaned_customers WHERE customer_id IS NOT NULL
