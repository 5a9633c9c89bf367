SELECT * EXCLUDE (source_file, file_mod_time, ingested_at)
FROM raw_return_policy
WHERE product_category IN (SELECT category FROM ${silver_products})
