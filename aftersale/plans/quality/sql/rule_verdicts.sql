-- Every row that the drop rules judge, with a map from rule name to verdict.
SELECT 'customers' AS table_name, customer_id AS record_id, source_file, ingested_at,
    MAP {'valid_customer_id': customer_id IS NOT NULL, 'valid_email': email IS NOT NULL} AS verdicts
FROM ${newest_customers}
UNION ALL
SELECT 'products', product_id, source_file, ingested_at, MAP {'valid_product_id': product_id IS NOT NULL}
FROM raw_products
UNION ALL
SELECT 'orders', order_id, source_file, ingested_at, MAP {
    'valid_order_id': order_id IS NOT NULL,
    'valid_status': (status IN ('placed', 'shipped', 'delivered', 'cancelled')) IS TRUE
}
FROM raw_orders
UNION ALL
SELECT 'order_items', order_item_id, source_file, ingested_at,
    MAP {'valid_item': order_item_id IS NOT NULL AND order_id IS NOT NULL}
FROM raw_order_items
UNION ALL
SELECT 'invoices', invoice_id, source_file, ingested_at,
    MAP {'valid_invoice': invoice_id IS NOT NULL AND order_id IS NOT NULL}
FROM raw_invoices
UNION ALL
SELECT 'payments', payment_id, source_file, ingested_at, MAP {
    'valid_payment': payment_id IS NOT NULL,
    'valid_pay_status': (payment_status IN ('pending', 'completed', 'failed', 'refunded')) IS TRUE
}
FROM raw_payments
UNION ALL
SELECT 'returns', return_id, source_file, ingested_at, MAP {
    'valid_return': return_id IS NOT NULL AND order_id IS NOT NULL,
    'valid_ret_status':
        (return_status IN ('requested', 'approved', 'shipped_back', 'received', 'refund_processed', 'rejected')) IS TRUE
}
FROM raw_returns
UNION ALL
SELECT 'shipping', tracking_id, source_file, ingested_at, MAP {'valid_tracking': tracking_id IS NOT NULL}
FROM raw_shipping_tracking
