SELECT request_id, customer_id,
    recency: (dense_rank() OVER (PARTITION BY request_id, customer_id ORDER BY order_date DESC, order_id DESC))::INT,
    order_id, order_date, order_status, order_total, invoice_number, payment_status
FROM ${identified_requests} JOIN ${customer_orders} USING (customer_id)
WHERE intent = 'recent_orders' AND order_date >= '2025-10-17' AND order_date < '2026-04-17'
