SELECT request_id, customer_id, order_id, order_date, order_item_id, product_name, is_eligible_for_return,
    eligibility_reason, days_remaining_to_return, estimated_refund_amount
FROM ${identified_requests} JOIN ${return_eligibility} USING (customer_id)
WHERE intent = 'last_order_eligibility' AND words <> '' AND contains(lower(product_name), words)
QUALIFY order_id = first_value(order_id) OVER (
    PARTITION BY request_id, customer_id ORDER BY order_date DESC NULLS LAST, order_id DESC
)
