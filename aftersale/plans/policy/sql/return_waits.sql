-- Days from order to request, for every combination of a return with a row of its order and its product.
SELECT product_category: category, return_window_days, requested_at, wait: (requested_at::DATE - order_date::DATE)::INT
FROM ${silver_returns} JOIN ${silver_orders} USING (order_id) JOIN ${silver_products} USING (product_id)
WHERE wait IS NOT NULL
