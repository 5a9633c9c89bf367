SELECT payment_id, invoice_id, payment_status, paid_at, invoice_date,
    days_since_payment: (DATE '2026-04-17' - paid_at::DATE)::INT,
    days_to_payment: (paid_at::DATE - invoice_date::DATE)::INT
FROM ${silver_payments} LEFT JOIN ${silver_invoices} USING (invoice_id)
