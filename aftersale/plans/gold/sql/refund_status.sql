WITH by_status(return_status, message) AS (
    VALUES ('requested', 'Your return request is being reviewed (1-2 business days)'),
        ('approved', 'Please ship the item back using the prepaid label'),
        ('shipped_back', 'Waiting to receive your return - refund will process after inspection'),
        ('refund_processed', 'Refund complete')
), by_method(return_status, refund_method, message) AS (
    VALUES ('received', 'credit_card', 'Refund will appear on your card in 5-10 business days'),
        ('received', 'store_credit', 'Store credit will be applied within 24 hours'),
        ('received', 'wallet', 'Refund will appear in your account in 2-3 business days'),
        ('received', 'original_payment', 'Refund will appear in your account in 2-3 business days')
), latest AS (
    SELECT DISTINCT ON (order_id, payment_status) *
    FROM ${silver_payments}
    ORDER BY paid_at DESC NULLS LAST, payment_id DESC, transaction_ref DESC NULLS LAST, amount DESC NULLS LAST,
        payment_method DESC NULLS LAST
)
SELECT return_id, customer_id, customer_name, email, order_id, product_name, refund_amount, refund_method,
    return_status, requested_at, completed_at, days_in_process, refund_payment_status: refund.payment_status,
    refund_processed_at: refund.paid_at, refund_transaction_ref: refund.transaction_ref,
    refund_timeline_message: coalesce(by_status.message, by_method.message, 'Contact support for details'),
    original_payment_method: charge.payment_method, original_payment_amount: charge.amount
FROM ${silver_returns}
JOIN ${silver_customers} USING (customer_id)
LEFT JOIN ${silver_products} USING (product_id)
LEFT JOIN (FROM latest WHERE payment_status = 'refunded') refund USING (order_id)
LEFT JOIN (FROM latest WHERE payment_status = 'completed') charge USING (order_id)
LEFT JOIN by_status USING (return_status)
LEFT JOIN by_method USING (return_status, refund_method)
