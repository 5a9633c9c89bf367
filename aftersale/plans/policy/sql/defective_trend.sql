SELECT return_month, defective_returns: sum(defective_returns)::BIGINT, total_returns: sum(total_returns)::BIGINT,
    defective_rate: 100 * sum(defective_returns) / sum(total_returns)
FROM ${return_analysis}
GROUP BY return_month
