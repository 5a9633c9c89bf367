WITH accepted AS (
    SELECT product_category, return_id, wait: min(requested_at::DATE - order_date::DATE),
        by_choice: bool_and(return_reason IN ('CHANGED_MIND', 'SIZE_FIT')), refund: max(refund_amount)
    FROM ${returns_under_review}
    WHERE return_status <> 'rejected'
    GROUP BY ALL
), effects AS (
    SELECT *, present_window: ifnull(current_return_window_days, 30),
        barred: by_choice AND wait <= present_window AND current_is_final_sale IS NOT TRUE
            AND (proposed_is_final_sale OR wait > proposed_return_window_days),
        added_fee: proposed_restocking_fee_pct - ifnull(current_restocking_fee_pct, 0),
        saved: CASE WHEN barred THEN refund WHEN by_choice THEN refund * added_fee * 0.01 END
    FROM ${logged_proposals} LEFT JOIN accepted USING (product_category)
)
SELECT policy_id, product_category, proposed_return_window_days, proposed_restocking_fee_pct, proposed_is_final_sale,
    claimed_return_reduction_pct: estimated_return_reduction_pct, claimed_cost_savings: estimated_cost_savings,
    barred_returns: count(*) FILTER (barred),
    estimated_return_reduction_pct:
        ((20000 * barred_returns + count(return_id)) // nullif(2 * count(return_id), 0) * 0.01)::DECIMAL(5, 2),
    estimated_cost_savings: try_cast(round(ifnull(sum(saved), 0), 2) AS DECIMAL(12, 2))
FROM effects
GROUP BY ALL
