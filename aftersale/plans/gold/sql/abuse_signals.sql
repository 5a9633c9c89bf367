WITH per_buyer AS (
    SELECT o.customer_id, total_returns: count(DISTINCT return_id), total_orders: count(DISTINCT order_id),
        total_refund_value: sum(refund_amount)::DECIMAL(22, 2),
        changed_mind_count: count(*) FILTER (return_reason = 'CHANGED_MIND')
    FROM ${silver_orders} o LEFT JOIN ${silver_returns} USING (order_id)
    GROUP BY ALL
)
SELECT customer_id, customer_name, loyalty_tier, signup_date, total_returns, total_orders,
    personal_return_rate_pct: ((20000 * total_returns + total_orders) // (2 * total_orders) * 0.01)::DECIMAL(12, 2),
    total_refund_value, changed_mind_count,
    abuse_risk_level: CASE
        WHEN 100 * total_returns > 50 * total_orders THEN 'high_risk'
        WHEN 100 * total_returns > 30 * total_orders THEN 'medium_risk'
        ELSE 'low_risk'
    END
FROM per_buyer JOIN ${silver_customers} USING (customer_id)
WHERE total_returns >= 3
