SELECT v.channel, v.customer_id, v.order_date, v.order_id, shipping_cost: v.shipping_cost::DOUBLE, v.status,
    tax_amount: v.tax_amount::DOUBLE, total_amount: v.total_amount::DOUBLE, is_rescued, source_file
FROM ${landed_rows}
WHERE feed = 'orders'
