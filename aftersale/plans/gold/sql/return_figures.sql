-- The figures of each `grain` and month in `matched`, which the enclosing statement defines.
-- (2n + sign(n) d) // 2d is n / d rounded half away from zero, in exact integers.
WITH totals AS (
    SELECT grain, return_month, n: count(*),
        total_returns: count(DISTINCT return_id), total_orders_in_category: count(DISTINCT order_id),
        reasons: histogram(return_reason), rejected: count(*) FILTER (return_status = 'rejected'),
        refund_cents: (sum(refund_amount) * 100)::BIGINT, refunds: count(refund_amount),
        line_cents: (sum(line_total) * 100)::BIGINT, lines: count(line_total),
        day_tenths: (sum(days_in_process) * 10)::BIGINT, timed: count(days_in_process),
        wait_tenths: (sum(wait) * 10)::BIGINT, waits: count(wait)
    FROM matched
    GROUP BY ALL
)
SELECT grain.*, total_returns, total_orders_in_category,
    return_rate_pct:
        ((20000 * total_returns + total_orders_in_category) // (2 * total_orders_in_category) * 0.01)::DECIMAL(12, 2),
    defective_returns: ifnull(reasons['DEFECTIVE'], 0)::BIGINT,
    wrong_item_returns: ifnull(reasons['WRONG_ITEM'], 0)::BIGINT,
    not_as_described_returns: ifnull(reasons['NOT_AS_DESCRIBED'], 0)::BIGINT,
    changed_mind_returns: ifnull(reasons['CHANGED_MIND'], 0)::BIGINT,
    size_fit_returns: ifnull(reasons['SIZE_FIT'], 0)::BIGINT,
    late_arrival_returns: ifnull(reasons['ARRIVED_LATE'], 0)::BIGINT,
    total_refund_cost: (refund_cents * 0.01)::DECIMAL(22, 2),
    avg_refund_amount: ((2 * refund_cents + sign(refund_cents) * refunds) // (2 * refunds) * 0.01)::DECIMAL(12, 2),
    avg_item_value: ((2 * line_cents + sign(line_cents) * lines) // (2 * lines) * 0.01)::DECIMAL(12, 2),
    avg_processing_days: ((2 * day_tenths + sign(day_tenths) * timed) // (2 * timed) * 0.1)::DECIMAL(10, 1),
    avg_days_to_return_request: ((2 * wait_tenths + sign(wait_tenths) * waits) // (2 * waits) * 0.1)::DECIMAL(10, 1),
    rejection_rate_pct: ((20000 * rejected + n) // (2 * n) * 0.01)::DECIMAL(5, 2),
    return_month
FROM totals
