SELECT request_id, customer_id, order_id, invoice_number, invoice_date, invoice_total, invoice_due_date, is_overdue,
    payment_status, invoice_pdf_url
FROM ${identified_requests} JOIN ${customer_orders} USING (customer_id)
WHERE intent = 'invoices_in_period'
    AND invoice_date::DATE >= ifnull(period_start, DATE '-infinity')
    AND invoice_date::DATE < ifnull(period_end, DATE 'infinity')
