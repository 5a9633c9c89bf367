SELECT v.product_category, return_window_days: v.return_window_days::INT, restocking_fee_pct: v.restocking_fee_pct::INT,
    v.conditions_text, is_final_sale: v.is_final_sale::BOOLEAN, v.reason_code, v.reason_label, is_rescued, source_file
FROM ${landed_rows}
WHERE feed = 'return_policy'
