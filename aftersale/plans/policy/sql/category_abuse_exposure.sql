SELECT product_category, abuse_customers_count: count(DISTINCT customer_id) FILTER (abuse_risk_level = 'high_risk'),
    abuse_refund_total: ifnull(sum(refund_amount) FILTER (abuse_risk_level = 'high_risk'), 0)::DECIMAL(22, 2),
    total_refund_cost: ifnull(sum(refund_amount), 0)::DECIMAL(22, 2),
    abuse_share_pct: 100 * abuse_refund_total / nullif(total_refund_cost, 0)
FROM ${returns_under_review} LEFT JOIN ${abuse_signals} USING (customer_id)
GROUP BY product_category
