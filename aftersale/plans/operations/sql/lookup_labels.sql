WITH labels AS (
    SELECT DISTINCT ON (reason_code) return_reason: reason_code, policy_label: reason_label
    FROM raw_return_policy
    WHERE product_category = 'ALL' AND reason_label IS NOT NULL
    ORDER BY ingested_at DESC, reason_label DESC
)
SELECT return_id, return_reason, policy_label FROM ${silver_returns} LEFT JOIN labels USING (return_reason)
