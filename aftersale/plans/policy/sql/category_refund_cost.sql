WITH categories AS (
    SELECT product_category, total_returns: sum(total_returns)::BIGINT,
        total_refund_cost: sum(total_refund_cost)::DECIMAL(22, 2)
    FROM ${return_analysis}
    GROUP BY product_category
)
SELECT *, cost_rank: (row_number() OVER (ORDER BY total_refund_cost DESC NULLS LAST, product_category NULLS LAST))::INT
FROM categories
