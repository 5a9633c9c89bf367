SELECT product_category, order_count: count(DISTINCT order_id), return_count: count(DISTINCT return_id),
    return_rate_pct: 100 * return_count / nullif(order_count, 0)
FROM ${sales_and_returns}
WHERE happened_at >= '2026-04-01' AND happened_at < '2026-07-01'
GROUP BY product_category
