-- Every combination of a return with a row of its order, its line and its product.
SELECT r.*, product_category: p.category, p.brand, current_return_window: p.return_window_days, i.line_total,
    return_month: date_trunc('month', r.requested_at)::TIMESTAMP,
    wait: r.requested_at::DATE - o.order_date::DATE
FROM ${silver_returns} r
JOIN ${silver_orders} o ON o.order_id = r.order_id
JOIN ${silver_order_items} i USING (order_item_id)
JOIN ${silver_products} p ON p.product_id = r.product_id
