SELECT amount: v.amount::DOUBLE, v.invoice_id, v.order_id, v.paid_at, v.payment_id, v.payment_method, v.payment_status,
    v.transaction_ref, is_rescued, source_file
FROM ${landed_rows}
WHERE feed = 'payments'
