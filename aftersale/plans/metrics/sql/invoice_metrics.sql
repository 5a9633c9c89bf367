WITH invoice_rows AS (
    SELECT *, grain: struct_pack(
        invoice_month := date_trunc('month', invoice_date)::TIMESTAMP, payment_status, payment_method, product_category,
        order_channel, is_overdue := is_overdue::VARCHAR
    )
    FROM ${invoice_details}
)
SELECT grain.*, * EXCLUDE (grain) FROM ${invoice_measures} WHERE grain IS NOT NULL
