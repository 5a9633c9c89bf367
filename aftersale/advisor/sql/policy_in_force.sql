SELECT DISTINCT ON (product_category) product_category, return_window_days, restocking_fee_pct, is_final_sale
FROM raw_return_policy
ORDER BY ingested_at DESC, return_window_days DESC NULLS LAST, restocking_fee_pct DESC NULLS LAST,
    is_final_sale DESC NULLS LAST
