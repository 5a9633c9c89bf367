-- Every sold line and every return, with its product's category and brand and the time at which it counts.
SELECT product_category: category, brand, happened_at, order_id, return_id
FROM (
    SELECT product_id, happened_at: order_date, order_id
    FROM ${silver_orders} JOIN ${silver_order_items} USING (order_id)
    WHERE status <> 'cancelled'
    UNION ALL BY NAME
    SELECT product_id, happened_at: requested_at, return_id FROM ${silver_returns}
)
JOIN ${silver_products} USING (product_id)
