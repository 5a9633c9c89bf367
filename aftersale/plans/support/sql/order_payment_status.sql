SELECT request_id, customer_id, order_id, invoice_number, order_total, payment_status, payment_method, transaction_ref,
    payment_amount, paid_at
FROM ${identified_requests} JOIN ${customer_orders} USING (customer_id)
WHERE intent = 'order_payment_status' AND order_id = quoted
