-- The policy measures of each `grain` in `analysis_rows`, which the enclosing statement defines, and over all its rows.
SELECT grain, total_returns: sum(total_returns)::BIGINT, total_refund_cost: sum(total_refund_cost)::DECIMAL(22, 2),
    avg_return_rate: avg(return_rate_pct), avg_processing_days: avg(avg_processing_days),
    defective_returns: sum(defective_returns)::BIGINT, changed_mind_returns: sum(changed_mind_returns)::BIGINT,
    wrong_item_returns: sum(wrong_item_returns)::BIGINT, size_fit_returns: sum(size_fit_returns)::BIGINT,
    avg_rejection_rate: avg(rejection_rate_pct), defective_rate: 100 * sum(defective_returns) / sum(total_returns)
FROM analysis_rows
GROUP BY ROLLUP (grain)
