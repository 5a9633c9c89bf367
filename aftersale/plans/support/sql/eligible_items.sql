SELECT request_id, customer_id, order_id, order_date, order_item_id, product_name, days_remaining_to_return,
    estimated_refund_amount
FROM ${identified_requests} JOIN ${return_eligibility} USING (customer_id)
WHERE intent = 'eligible_items' AND is_eligible_for_return
