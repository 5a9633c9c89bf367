SELECT DISTINCT ON (invoice_id) invoice_id, payment_id, payment_method, payment_status, transaction_ref, amount, paid_at
FROM ${silver_payments}
WHERE payment_status IN ('completed', 'pending') AND invoice_id IS NOT NULL
ORDER BY paid_at DESC NULLS LAST, payment_id DESC, transaction_ref DESC NULLS LAST, amount DESC NULLS LAST,
    payment_method DESC NULLS LAST, payment_status DESC
