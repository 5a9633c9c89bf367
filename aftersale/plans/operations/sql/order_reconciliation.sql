WITH orders AS (
    SELECT DISTINCT ON (order_id) order_id, status, order_total: total_amount,
        goods_total: total_amount - tax_amount - shipping_cost
    FROM ${silver_orders}
    ORDER BY ingested_at DESC, status DESC, total_amount DESC NULLS LAST, tax_amount DESC NULLS LAST,
        shipping_cost DESC NULLS LAST
), lines AS (
    SELECT order_id, lines_total: sum(line_total), n_lines: count(*)
    FROM (
        SELECT DISTINCT ON (order_item_id) * FROM ${silver_order_items}
        ORDER BY ingested_at DESC, order_id DESC, line_total DESC NULLS LAST
    )
    GROUP BY ALL
), invoices AS (
    SELECT order_id, invoiced: sum(total), n_invoices: count(*), past_due: bool_or(is_overdue)
    FROM (
        SELECT DISTINCT ON (invoice_id) * FROM ${silver_invoices}
        ORDER BY ingested_at DESC, order_id DESC, total DESC NULLS LAST, is_overdue DESC NULLS LAST
    )
    GROUP BY ALL
), payments AS (
    SELECT order_id, paid: sum(amount) FILTER (payment_status = 'completed'),
        refunds_paid: sum(amount) FILTER (payment_status = 'refunded')
    FROM (
        SELECT DISTINCT ON (payment_id) * FROM ${silver_payments}
        ORDER BY ingested_at DESC, order_id DESC NULLS LAST, payment_status DESC, amount DESC NULLS LAST
    )
    GROUP BY ALL
), refunds AS (
    SELECT order_id, refunds_granted: sum(refund_amount) FILTER (return_status = 'refund_processed')
    FROM (
        SELECT DISTINCT ON (return_id) * FROM ${silver_returns}
        ORDER BY ingested_at DESC, order_id DESC, return_status DESC, refund_amount DESC NULLS LAST
    )
    GROUP BY ALL
), amounts AS (
    SELECT order_id, order_total, goods_total, lines_total, invoiced, paid, refunds_granted, refunds_paid,
        status, n_lines, n_invoices, past_due
    FROM orders
    LEFT JOIN lines USING (order_id)
    LEFT JOIN invoices USING (order_id)
    LEFT JOIN payments USING (order_id)
    LEFT JOIN refunds USING (order_id)
)
SELECT order_id, COLUMNS(* EXCLUDE (order_id, status, n_lines, n_invoices, past_due))::DECIMAL(22, 2),
    discrepancies: if(abs(lines_total - goods_total) > 0.05, ['lines_differ'], [])
        || if(abs(invoiced - order_total) > 0.05, ['invoices_differ'], [])
        || if(paid - order_total > 0.05, ['overpaid'], [])
        || if(refunds_granted - ifnull(refunds_paid, 0) > 0.05, ['refund_not_paid'], [])
        || if(refunds_paid - ifnull(paid, 0) > 0.05, ['refunded_more_than_paid'], [])
        || if(status <> 'cancelled' AND (status = 'delivered' OR past_due) AND order_total - ifnull(paid, 0) > 0.05,
            ['underpaid'], [])
        || if(status <> 'cancelled' AND n_lines IS NULL, ['no_lines'], [])
        || if(status IN ('shipped', 'delivered') AND n_invoices IS NULL, ['not_invoiced'], [])
FROM amounts
WHERE len(discrepancies) > 0
