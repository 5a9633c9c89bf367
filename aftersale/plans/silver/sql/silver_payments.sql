SELECT * EXCLUDE (source_file, file_mod_time) REPLACE (
        try_cast(amount::VARCHAR AS DECIMAL(12, 2)) AS amount,
        try_cast(paid_at AS TIMESTAMP) AS paid_at
    )
FROM raw_payments
WHERE payment_id IS NOT NULL AND payment_status IN ('pending', 'completed', 'failed', 'refunded')
