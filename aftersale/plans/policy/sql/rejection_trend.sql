SELECT return_month, total_returns: count(DISTINCT return_id),
    rejected_returns: count(DISTINCT return_id) FILTER (return_status = 'rejected'),
    rejection_rate: 100 * rejected_returns / nullif(total_returns, 0)
FROM range(TIMESTAMP '2025-10-01', TIMESTAMP '2026-04-01', INTERVAL 1 MONTH) AS months(return_month)
LEFT JOIN ${customer_returns} ON date_trunc('month', requested_at) = return_month
GROUP BY return_month
