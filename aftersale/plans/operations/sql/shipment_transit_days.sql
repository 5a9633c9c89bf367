WITH placed AS (SELECT order_id, first_placed: min(order_date) FROM ${silver_orders} GROUP BY ALL),
    requested AS (SELECT return_id, first_requested: min(requested_at) FROM ${silver_returns} GROUP BY ALL)
SELECT tracking_id, order_id, return_id, carrier, status, is_delayed, leg: if(return_id IS NULL, 'outbound', 'return'),
    started_at: if(return_id IS NULL, first_placed, first_requested),
    days_in_transit: (if(status = 'delivered', last_update::DATE, DATE '2026-04-17') - started_at::DATE)::INT
FROM ${silver_shipping} LEFT JOIN placed USING (order_id) LEFT JOIN requested USING (return_id)
