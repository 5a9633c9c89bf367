WITH statuses(return_status, progress, days_allowed, next_move) AS (
    VALUES ('requested', 1, 4, 'shop'), ('approved', 2, 14, 'customer'), ('shipped_back', 3, 21, 'carrier'),
        ('received', 4, 28, 'shop'), ('refund_processed', 5, NULL, NULL), ('rejected', 6, NULL, NULL)
), aged AS (
    SELECT * REPLACE (
        round(date_sub('hour', requested_at, TIMESTAMP '2026-04-17') / 24, 1)::DECIMAL(10, 1) AS days_in_process
    )
    FROM ${silver_returns}
), newest AS (
    SELECT DISTINCT ON (return_id) *
    FROM aged JOIN statuses USING (return_status)
    ORDER BY ingested_at DESC, progress DESC, days_in_process DESC NULLS LAST, refund_amount DESC NULLS LAST,
        order_id DESC, customer_id DESC NULLS LAST
)
SELECT return_id, return_status, days_in_process, refund_amount, order_id, customer_id, days_allowed,
    waiting_for:
        if(return_id IN (SELECT return_id FROM ${silver_shipping} WHERE status = 'delivered'), 'shop', next_move)
FROM newest
WHERE days_in_process > days_allowed
