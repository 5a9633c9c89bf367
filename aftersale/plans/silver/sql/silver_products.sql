-- Amounts go through text here and in the other silver tables, so that 1.005 is rounded as it is written.
SELECT * EXCLUDE (source_file, file_mod_time) REPLACE (try_cast(price::VARCHAR AS DECIMAL(10, 2)) AS price)
FROM raw_products
WHERE product_id IS NOT NULL
