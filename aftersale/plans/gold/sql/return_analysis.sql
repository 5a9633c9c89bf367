WITH matched AS (SELECT *, grain: struct_pack(product_category, brand, current_return_window) FROM ${matched_returns})
SELECT * EXCLUDE (avg_days_to_return_request) FROM ${return_figures}
