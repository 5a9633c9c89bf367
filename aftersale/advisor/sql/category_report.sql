WITH trends AS (
    SELECT product_category,
        change: max(return_rate_pct) FILTER (month_start = '2026-03-01')
            - max(return_rate_pct) FILTER (month_start = '2025-10-01')
    FROM ${category_rate_trend}
    GROUP BY ALL
), reasons AS (
    SELECT product_category, reasons: list({'reason': return_reason, 'pct': share_pct} ORDER BY reason_rank)
    FROM ${top_reasons}
    GROUP BY ALL
), spikes AS (
    SELECT product_category, spikes: count(*)
    FROM ${reason_spikes}
    WHERE return_month >= '2025-10-01' AND return_month < '2026-04-01'
    GROUP BY ALL
)
SELECT product_category, analysis_period: '2025-10-01 to 2026-03-31', total_returns: return_count, return_rate_pct,
    return_rate_trend: ['decreasing', 'flat', 'increasing'][2 + sign(change)], gap_points,
    top_reasons: ifnull(reasons, []),
    total_refund_cost: ifnull(total_refund_cost, 0),
    abuse_customers_count: ifnull(abuse_customers_count, 0), abuse_refund_total: ifnull(abuse_refund_total, 0),
    avg_days_to_request, near_deadline_pct, spike_count: ifnull(spikes, 0), current_window_days: return_window_days
FROM ${category_vs_overall}
LEFT JOIN trends USING (product_category)
LEFT JOIN reasons USING (product_category)
LEFT JOIN spikes USING (product_category)
LEFT JOIN ${category_abuse_exposure} USING (product_category)
LEFT JOIN ${deadline_clustering} USING (product_category)
LEFT JOIN ${policy_in_force} USING (product_category)
WHERE product_category IS NOT NULL
