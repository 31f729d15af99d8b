SELECT * EXCLUDE (last_ingested_at) FROM dim_product_upsert
