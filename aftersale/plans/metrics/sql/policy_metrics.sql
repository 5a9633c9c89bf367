WITH analysis_rows AS (
    SELECT *, grain: struct_pack(product_category, current_return_window, return_month) FROM ${return_analysis}
)
SELECT grain.*, * EXCLUDE (grain) FROM ${policy_measures} WHERE grain IS NOT NULL
