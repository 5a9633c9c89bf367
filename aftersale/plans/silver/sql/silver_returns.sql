WITH labels(return_reason, label) AS (
    VALUES ('DEFECTIVE', 'Product arrived defective or damaged'),
        ('WRONG_ITEM', 'Wrong item was shipped'),
        ('NOT_AS_DESCRIBED', 'Product does not match description'),
        ('CHANGED_MIND', 'Customer changed their mind'),
        ('SIZE_FIT', 'Size or fit issue'),
        ('ARRIVED_LATE', 'Item arrived after expected date')
), timed AS (
    SELECT *,
        date_sub('hour', try_cast(requested_at AS TIMESTAMP), try_cast(ifnull(completed_at, '2026-04-17') AS TIMESTAMP))
            AS whole_hours
    FROM raw_returns
    WHERE return_id IS NOT NULL AND order_id IS NOT NULL
        AND return_status IN ('requested', 'approved', 'shipped_back', 'received', 'refund_processed', 'rejected')
)
SELECT return_id, order_id, customer_id, order_item_id, product_id, return_reason,
    ifnull(label, return_reason) AS reason_label, return_status,
    try_cast(refund_amount::VARCHAR AS DECIMAL(12, 2)) AS refund_amount, refund_method,
    try_cast(COLUMNS(['requested_at', 'completed_at']) AS TIMESTAMP),
    round(whole_hours / 24, 1)::DECIMAL(10, 1) AS days_in_process,
    ingested_at
FROM timed LEFT JOIN labels USING (return_reason)
