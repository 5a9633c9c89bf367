-- The order measures of each `grain` in `order_rows`, which the enclosing statement defines, and over all its rows.
SELECT grain, total_orders: count(DISTINCT order_id), total_revenue: sum(order_total)::DECIMAL(22, 2),
    avg_order_value: avg(order_total), total_items_sold: sum(item_count)::BIGINT,
    unique_customers: count(DISTINCT customer_id), revenue_per_customer: total_revenue / nullif(unique_customers, 0),
    overdue_invoices: count(DISTINCT order_id) FILTER (is_overdue)
FROM order_rows
GROUP BY ROLLUP (grain)
