SELECT * EXCLUDE (source_file, file_mod_time, ingested_at) REPLACE (
        try_cast(order_date AS TIMESTAMP) AS order_date,
        try_cast(total_amount::VARCHAR AS DECIMAL(12, 2)) AS total_amount,
        try_cast(shipping_cost::VARCHAR AS DECIMAL(10, 2)) AS shipping_cost,
        try_cast(tax_amount::VARCHAR AS DECIMAL(10, 2)) AS tax_amount
    ),
    (DATE '2026-04-17' - try_cast(order_date AS TIMESTAMP)::DATE)::INT AS days_since_order,
    ingested_at
FROM raw_orders
WHERE order_id IS NOT NULL AND status IN ('placed', 'shipped', 'delivered', 'cancelled')
