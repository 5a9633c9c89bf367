WITH sorted AS (
    SELECT product_category, return_rows: count(*), waits: list(wait ORDER BY wait) FROM ${return_waits} GROUP BY ALL
)
SELECT product_category, return_rows, p50_days: waits[(50 * return_rows + 99) // 100],
    p90_days: waits[(90 * return_rows + 99) // 100], p99_days: waits[(99 * return_rows + 99) // 100]
FROM sorted
