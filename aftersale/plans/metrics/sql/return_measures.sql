-- The return measures of each `grain` in `return_rows`, which the enclosing statement defines, and over all its rows.
SELECT grain, total_returns: count(DISTINCT return_id), total_refund_amount: sum(refund_amount)::DECIMAL(22, 2),
    avg_refund_amount: avg(refund_amount), avg_days_to_process: avg(days_in_process),
    returns_in_transit: count(DISTINCT return_id) FILTER (return_status = 'shipped_back'),
    pending_refunds: count(DISTINCT return_id) FILTER (return_status IN ('approved', 'shipped_back', 'received')),
    completed_refunds: count(DISTINCT return_id) FILTER (return_status = 'refund_processed'),
    rejected_returns: count(DISTINCT return_id) FILTER (return_status = 'rejected'),
    rejection_rate: 100 * rejected_returns / nullif(total_returns, 0)
FROM return_rows
GROUP BY ROLLUP (grain)
