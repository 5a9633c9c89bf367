WITH payments AS (SELECT paid_for: invoice_id, payment_id, payment_status FROM ${silver_payments})
SELECT invoice_id, invoice_number, order_id, customer_id, total, due_date,
    days_overdue: (DATE '2026-04-17' - due_date)::INT,
    failed_attempts:
        (SELECT count(DISTINCT payment_id) FROM payments WHERE paid_for = invoice_id AND payment_status = 'failed'),
    has_pending_payment: EXISTS (FROM payments WHERE paid_for = invoice_id AND payment_status = 'pending')
FROM ${silver_invoices}
WHERE is_overdue AND NOT EXISTS (FROM payments WHERE paid_for = invoice_id AND payment_status = 'completed')
