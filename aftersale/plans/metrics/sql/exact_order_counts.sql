-- The true counts that approx_order_metrics estimates.
SELECT grain: ['month_channel', 'month', 'channel', 'all'][grouping(order_month, order_channel) + 1],
    order_month, order_channel, order_rows: count(*), orders: count(DISTINCT order_id),
    customers: count(DISTINCT customer_id)
FROM (SELECT *, order_month: date_trunc('month', order_date)::TIMESTAMP, order_channel: channel FROM ${silver_orders})
SEMI JOIN ${silver_customers} USING (customer_id)
GROUP BY CUBE (order_month, order_channel)
HAVING count(*) > 0
