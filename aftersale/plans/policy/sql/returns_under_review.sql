-- The tracked returns of the last six full months.
SELECT * FROM ${customer_returns} WHERE requested_at >= '2025-10-01' AND requested_at < '2026-04-01'
