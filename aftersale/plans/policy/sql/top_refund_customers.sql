WITH customers AS (
    SELECT customer_id, customer_name, completed_refunds: count(DISTINCT return_id),
        total_refund_amount: sum(refund_amount)::DECIMAL(22, 2)
    FROM ${customer_returns}
    WHERE return_status = 'refund_processed'
    GROUP BY ALL
)
SELECT refund_rank: (row_number() OVER (ORDER BY total_refund_amount DESC, customer_id))::INT, *
FROM customers
WHERE total_refund_amount IS NOT NULL
QUALIFY refund_rank <= 10
