WITH reasons AS (
    SELECT product_category, return_reason, return_count: count(DISTINCT return_id),
        in_category: (sum(return_count) OVER (PARTITION BY product_category))::BIGINT
    FROM ${returns_under_review}
    GROUP BY product_category, return_reason
)
SELECT product_category,
    reason_rank:
        (row_number() OVER (PARTITION BY product_category ORDER BY return_count DESC, return_reason NULLS LAST))::INT,
    return_reason, return_count,
    share_pct: ((2000 * return_count + in_category) // (2 * in_category) * 0.1)::DECIMAL(4, 1)
FROM reasons
QUALIFY reason_rank <= 3
