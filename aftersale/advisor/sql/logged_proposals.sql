-- The columns of log_policy_proposals except supporting_data, whose JSON layout is open.
SELECT policy_id, product_category, proposed_at: entered_at, proposed_by: ifnull(author, 'supervisor_agent'),
    current_return_window_days: return_window_days,
    current_restocking_fee_pct: try_cast(restocking_fee_pct AS DECIMAL(5, 2)), current_is_final_sale: is_final_sale,
    proposed_return_window_days, try_cast(COLUMNS('proposed_restocking_fee_pct')::VARCHAR AS DECIMAL(5, 2)),
    proposed_is_final_sale, rationale, try_cast(COLUMNS('estimated_return_reduction_pct')::VARCHAR AS DECIMAL(5, 2)),
    try_cast(COLUMNS('estimated_cost_savings')::VARCHAR AS DECIMAL(12, 2)), estimated_customer_impact,
    status: 'proposed', reviewed_by: NULL::VARCHAR, reviewed_at: NULL::TIMESTAMP, policy_document_url
FROM ${first_proposals} LEFT JOIN ${policy_in_force} USING (product_category)
