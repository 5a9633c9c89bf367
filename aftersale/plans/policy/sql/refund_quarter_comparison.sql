WITH costs AS (
    SELECT product_category,
        this_quarter_cost: ifnull(sum(total_refund_cost) FILTER (quarter(return_month) = 2), 0)::DECIMAL(22, 2),
        last_quarter_cost: ifnull(sum(total_refund_cost) FILTER (quarter(return_month) = 1), 0)::DECIMAL(22, 2)
    FROM ${return_analysis}
    WHERE return_month >= '2026-01-01' AND return_month < '2026-07-01'
    GROUP BY product_category
)
SELECT *, cost_change: (this_quarter_cost - last_quarter_cost)::DECIMAL(22, 2),
    change_pct: 100 * cost_change / nullif(last_quarter_cost, 0)
FROM costs
