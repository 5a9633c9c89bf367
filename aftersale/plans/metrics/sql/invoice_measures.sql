-- The invoice measures of each `grain` in `invoice_rows`, which the enclosing statement defines, and over all its rows.
SELECT grain, total_invoices: count(DISTINCT invoice_id), total_invoiced_amount: sum(invoice_total)::DECIMAL(22, 2),
    total_tax_collected: sum(tax)::DECIMAL(22, 2), total_shipping_revenue: sum(shipping)::DECIMAL(22, 2),
    avg_invoice_value: avg(invoice_total), overdue_invoice_count: count(DISTINCT invoice_id) FILTER (is_overdue),
    total_line_items: count(DISTINCT order_item_id)
FROM invoice_rows
GROUP BY ROLLUP (grain)
