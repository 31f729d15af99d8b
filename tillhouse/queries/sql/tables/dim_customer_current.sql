SELECT * EXCLUDE (created_at, updated_at, start_at, end_at) FROM dim_customer WHERE end_at IS NULL
