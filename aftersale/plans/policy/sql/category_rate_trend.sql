WITH events AS (
    SELECT * FROM ${sales_and_returns} WHERE happened_at >= '2025-10-01' AND happened_at < '2026-04-01'
), months AS (
    SELECT DISTINCT product_category, month_start: unnest(range(DATE '2025-10-01', DATE '2026-04-01', INTERVAL 1 MONTH))
    FROM events
), rates AS (
    SELECT months.*, order_count: count(DISTINCT order_id), return_count: count(DISTINCT return_id),
        return_rate_pct: 100 * return_count / nullif(order_count, 0)
    FROM months LEFT JOIN events
        ON events.product_category IS NOT DISTINCT FROM months.product_category
        AND date_trunc('month', happened_at) = month_start
    GROUP BY months.product_category, month_start
)
SELECT *, direction: ['decreasing', 'flat', 'increasing'][
    2 + sign(return_rate_pct - lag(return_rate_pct) OVER (PARTITION BY product_category ORDER BY month_start))
]
FROM rates
