WITH return_rows AS (
    SELECT *, grain: struct_pack(
        return_month := date_trunc('month', requested_at)::TIMESTAMP, product_category, return_reason, refund_method,
        return_carrier
    )
    FROM ${customer_returns}
)
SELECT grain.*, * EXCLUDE (grain) FROM ${return_measures} WHERE grain IS NOT NULL
