SELECT invoice_number, strftime(COLUMNS(['invoice_date', 'due_date']), '%B %-d, %Y'), customer_name, product_name,
    quantity,
    replace(
        format('${:,.2f}', COLUMNS(['unit_price', 'discount_amount', 'line_total', 'invoice_total'])::DOUBLE),
        '$-', '-$'
    ),
    payment_status
FROM ${invoice_details}
