SELECT product_category, return_rows: count(*), avg_days_to_request: avg(wait),
    near_deadline_rows: count(*) FILTER (return_window_days - wait IN (0, 1, 2)),
    near_deadline_pct: 100 * near_deadline_rows / return_rows
FROM ${return_waits}
WHERE requested_at >= '2025-10-01' AND requested_at < '2026-04-01'
GROUP BY product_category
