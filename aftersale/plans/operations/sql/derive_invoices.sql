SELECT invoice_id: 'INV-' || split_part(order_id, '-', 2), order_id, customer_id,
    invoice_number: 'INV-2025-' || split_part(order_id, '-', 2), invoice_date: order_date,
    subtotal: (total_amount - tax_amount - shipping_cost)::DECIMAL(14, 2), tax: tax_amount, shipping: shipping_cost,
    total: total_amount, due_date: order_date::DATE + 30, pdf_url: '/invoices/' || order_id || '/invoice.pdf'
FROM ${silver_orders}
