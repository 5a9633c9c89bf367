WITH categories AS (
    SELECT product_category, order_count: count(DISTINCT order_id), return_count: count(DISTINCT return_id)
    FROM ${sales_and_returns}
    WHERE happened_at >= '2025-10-01' AND happened_at < '2026-04-01'
    GROUP BY product_category
)
SELECT *, return_rate_pct: 100 * return_count / nullif(order_count, 0),
    overall_rate_pct: 100 * sum(return_count) OVER () / nullif(sum(order_count) OVER (), 0),
    gap_points: return_rate_pct - overall_rate_pct
FROM categories
