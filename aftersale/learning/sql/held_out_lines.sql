-- The lines that return_propensity must score, and what became of them.
SELECT order_item_id, was_returned: (order_item_id IN (SELECT order_item_id FROM ${silver_returns})) IS TRUE
FROM ${silver_order_items} JOIN ${silver_orders} USING (order_id)
WHERE status = 'delivered'
GROUP BY order_item_id
HAVING min(order_date) >= '2026-01-01'
