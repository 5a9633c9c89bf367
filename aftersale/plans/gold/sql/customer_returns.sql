WITH descriptions(return_status, return_status_description) AS (
    VALUES ('requested', 'Return request under review'),
        ('approved', 'Return approved, awaiting shipment'),
        ('shipped_back', 'Return in transit'),
        ('received', 'Item received, refund processing (2-5 business days)'),
        ('refund_processed', 'Refund completed'),
        ('rejected', 'Return request rejected')
), purchase AS (
    SELECT order_id, order_date, order_status: status, days_since_order FROM ${silver_orders}
), line AS (
    SELECT order_item_id, returned_quantity: quantity, original_price: unit_price, original_line_total: line_total
    FROM ${silver_order_items}
), parcel AS (
    SELECT return_id, return_carrier: carrier, return_tracking_number: tracking_number, return_shipment_status: status,
        return_estimated_arrival: estimated_delivery, return_shipment_delayed: is_delayed
    FROM ${silver_shipping}
)
SELECT customer_id, customer_name, email, return_id, order_id, product_id, product_name, product_category: category,
    sku, return_reason, reason_label, return_status, refund_amount, refund_method, requested_at, completed_at,
    days_in_process, purchase.* EXCLUDE (order_id), line.* EXCLUDE (order_item_id), parcel.* EXCLUDE (return_id),
    return_status_description
FROM ${silver_returns}
JOIN descriptions USING (return_status)
JOIN ${silver_customers} USING (customer_id)
LEFT JOIN ${silver_products} USING (product_id)
LEFT JOIN purchase USING (order_id)
LEFT JOIN line USING (order_item_id)
LEFT JOIN parcel USING (return_id)
