SELECT request_id, customer_id, return_id, product_name, return_status, refund_amount, refund_method,
    refund_processed_at, refund_timeline_message
FROM ${identified_requests} JOIN ${refund_status} USING (customer_id)
WHERE intent = 'refund_lookup'
