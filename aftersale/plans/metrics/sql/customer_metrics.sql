WITH order_rows AS (SELECT *, grain: customer_id FROM ${customer_orders}),
    return_rows AS (SELECT *, grain: customer_id FROM ${customer_returns}),
    invoice_rows AS (SELECT *, grain: customer_id FROM ${invoice_details}),
    figures AS (
        SELECT customer_id, customer_name, total_orders, total_revenue, total_returns, pending_refunds,
            total_refund_amount, total_invoices, overdue_invoice_count, total_line_items
        FROM ${order_measures}
        FULL JOIN ${return_measures} USING (grain)
        FULL JOIN ${invoice_measures} USING (grain)
        JOIN (SELECT *, grain: customer_id FROM ${silver_customers}) USING (grain)
    )
SELECT customer_id, customer_name, ifnull(COLUMNS(* EXCLUDE (customer_id, customer_name)), 0) FROM figures
