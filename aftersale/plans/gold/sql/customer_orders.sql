WITH line_summary AS (
    SELECT order_id, count(*) AS item_count, sum(line_total)::DECIMAL(22, 2) AS items_total
    FROM ${silver_order_items}
    GROUP BY ALL
)
SELECT customer_id, customer_name, email, loyalty_tier, order_id, order_date, order_status: status,
    order_total: total_amount, shipping_cost, tax_amount, order_channel: channel, days_since_order,
    invoice_id, invoice_number, invoice_date, invoice_subtotal: subtotal, invoice_tax: tax, invoice_shipping: shipping,
    invoice_total: total, invoice_due_date: due_date, is_overdue, invoice_pdf_url: pdf_url,
    payment_id, payment_method, payment_status, transaction_ref, payment_amount: amount, paid_at,
    item_count, items_total
FROM ${silver_orders}
JOIN ${silver_customers} USING (customer_id)
LEFT JOIN line_summary USING (order_id)
LEFT JOIN (SELECT * EXCLUDE (customer_id) FROM ${silver_invoices}) USING (order_id)
LEFT JOIN ${latest_payment} USING (invoice_id)
