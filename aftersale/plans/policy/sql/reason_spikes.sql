WITH monthly AS (
    SELECT product_category, return_reason, return_month: date_trunc('month', requested_at)::TIMESTAMP,
        return_count: count(DISTINCT return_id)
    FROM ${customer_returns}
    GROUP BY ALL
)
SELECT later.*, previous_count: earlier.return_count,
    increase_pct: 100 * (later.return_count - earlier.return_count) / earlier.return_count
FROM monthly later JOIN monthly earlier
    ON later.return_month = earlier.return_month + INTERVAL 1 MONTH
    AND later.product_category IS NOT DISTINCT FROM earlier.product_category
    AND later.return_reason IS NOT DISTINCT FROM earlier.return_reason
WHERE later.return_count >= 1.4 * earlier.return_count
