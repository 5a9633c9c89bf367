WITH order_rows AS (
    SELECT *, grain: struct_pack(
        order_month := date_trunc('month', order_date)::TIMESTAMP, loyalty_tier, order_status, payment_status,
        payment_method, order_channel
    )
    FROM ${customer_orders}
)
SELECT grain.*, * EXCLUDE (grain) FROM ${order_measures} WHERE grain IS NOT NULL
