WITH late AS (
    SELECT category: product_category, return_id, refund: max(refund_amount)
    FROM ${returns_under_review}
    WHERE return_status <> 'rejected' AND requested_at::DATE - order_date::DATE > 21
    GROUP BY ALL
)
SELECT product_category, return_rate_pct, overall_rate_pct, excluded_returns: count(return_id),
    excluded_refunds: ifnull(sum(refund), 0)::DECIMAL(22, 2)
FROM ${category_vs_overall} LEFT JOIN late ON category IS NOT DISTINCT FROM product_category
WHERE return_rate_pct > overall_rate_pct
GROUP BY ALL
