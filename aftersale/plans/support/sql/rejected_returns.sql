SELECT request_id, customer_id, return_id, order_id, product_name, return_reason, reason_label, requested_at,
    completed_at
FROM ${identified_requests} JOIN ${customer_returns} USING (customer_id)
WHERE intent = 'rejected_returns' AND return_status = 'rejected'
