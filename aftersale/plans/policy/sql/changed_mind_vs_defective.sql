SELECT total_returns: ifnull(sum(total_returns), 0)::BIGINT,
    changed_mind_returns: ifnull(sum(changed_mind_returns), 0)::BIGINT,
    defective_returns: ifnull(sum(defective_returns), 0)::BIGINT,
    changed_mind_pct: 100 * sum(changed_mind_returns) / sum(total_returns),
    defective_pct: 100 * sum(defective_returns) / sum(total_returns)
FROM ${return_analysis}
