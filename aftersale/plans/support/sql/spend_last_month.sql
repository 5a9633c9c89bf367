SELECT request_id, customer_id, total_orders: count(DISTINCT order_id),
    total_revenue: ifnull(sum(order_total), 0)::DECIMAL(22, 2)
FROM ${identified_requests}
LEFT JOIN (FROM ${customer_orders} WHERE order_date >= '2026-03-01' AND order_date < '2026-04-01') USING (customer_id)
WHERE intent = 'spend_last_month'
GROUP BY ALL
