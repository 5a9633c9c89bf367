SELECT * EXCLUDE (source_file, file_mod_time, ingested_at) REPLACE (
        try_cast(invoice_date AS TIMESTAMP) AS invoice_date,
        try_cast(subtotal::VARCHAR AS DECIMAL(12, 2)) AS subtotal,
        try_cast(tax::VARCHAR AS DECIMAL(10, 2)) AS tax,
        try_cast(shipping::VARCHAR AS DECIMAL(10, 2)) AS shipping,
        try_cast(total::VARCHAR AS DECIMAL(12, 2)) AS total,
        try_cast(due_date AS DATE) AS due_date
    ),
    (try_cast(due_date AS DATE) < DATE '2026-04-17') IS TRUE AS is_overdue,
    ingested_at
FROM raw_invoices
WHERE invoice_id IS NOT NULL AND order_id IS NOT NULL
