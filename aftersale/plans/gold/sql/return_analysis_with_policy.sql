WITH matched AS (
    SELECT r.*,
        grain: struct_pack(
            product_category := r.product_category, brand, current_return_window := return_window_days,
            current_restocking_fee := restocking_fee_pct, is_final_sale
        )
    FROM ${matched_returns} r LEFT JOIN raw_return_policy USING (product_category)
)
SELECT * FROM ${return_figures}
