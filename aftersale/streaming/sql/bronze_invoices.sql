SELECT v.customer_id, v.due_date, v.invoice_date, v.invoice_id, v.invoice_number, v.order_id, v.pdf_url,
    shipping: v.shipping::DOUBLE, subtotal: v.subtotal::DOUBLE, tax: v.tax::DOUBLE, total: v.total::DOUBLE,
    is_rescued, source_file
FROM ${landed_rows}
WHERE feed = 'invoices'
