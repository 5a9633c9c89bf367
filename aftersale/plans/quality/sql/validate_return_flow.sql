WITH judged AS (
    SELECT *, closed: return_status IN ('refund_processed', 'rejected'),
        violation: CASE
            WHEN closed AND completed_at IS NULL THEN 'missing_completion'
            WHEN NOT closed AND completed_at IS NOT NULL THEN 'completed_while_open'
            WHEN completed_at < requested_at THEN 'completed_before_request'
        END
    FROM ${silver_returns}
)
SELECT return_id, return_status, requested_at, completed_at, is_valid: violation IS NULL, violation FROM judged
