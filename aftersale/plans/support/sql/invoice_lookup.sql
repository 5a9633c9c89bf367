SELECT request_id, customer_id, invoice_number, order_item_id, product_name, quantity, unit_price, discount_amount,
    line_total, invoice_total, payment_status, is_overdue, due_date, pdf_url
FROM ${identified_requests} JOIN ${invoice_details} USING (customer_id)
WHERE intent = 'invoice_lookup' AND invoice_number = quoted
