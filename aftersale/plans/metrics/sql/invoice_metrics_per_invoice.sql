WITH invoices AS (
    SELECT invoice_month: date_trunc('month', invoice_date)::TIMESTAMP, brand, invoice_id,
        max(COLUMNS(['invoice_total', 'tax', 'shipping', 'is_overdue'])), lines: list(order_item_id)
    FROM ${invoice_details}
    GROUP BY ALL
)
SELECT invoice_month, brand, total_invoices: count(*), total_invoiced_amount: sum(invoice_total)::DECIMAL(22, 2),
    total_tax_collected: sum(tax)::DECIMAL(22, 2), total_shipping_revenue: sum(shipping)::DECIMAL(22, 2),
    avg_invoice_value: avg(invoice_total), overdue_invoice_count: count(*) FILTER (is_overdue),
    total_line_items: list_unique(flatten(list(lines)))::BIGINT
FROM invoices
GROUP BY ALL
