SELECT *, month_rank: (dense_rank() OVER (PARTITION BY product_category ORDER BY return_month DESC NULLS LAST))::INT
FROM ${return_analysis} SEMI JOIN raw_return_policy USING (product_category)
