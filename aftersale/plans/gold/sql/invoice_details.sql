SELECT invoice_id, invoice_number, invoice_date, customer_id, customer_name, email, billing_address, shipping_address,
    order_id, order_date, order_channel: channel, order_item_id, product_name, sku, product_category: category, brand,
    quantity, unit_price, discount_amount, line_total, subtotal, tax, shipping, invoice_total: total, due_date,
    is_overdue, pdf_url, payment_method, payment_status, transaction_ref, paid_at
FROM ${silver_invoices}
JOIN ${silver_customers} USING (customer_id)
JOIN (SELECT * EXCLUDE (customer_id) FROM ${silver_orders}) USING (order_id)
LEFT JOIN ${latest_payment} USING (invoice_id)
LEFT JOIN ${silver_order_items} USING (order_id)
LEFT JOIN ${silver_products} USING (product_id)
