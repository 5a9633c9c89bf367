SELECT v.completed_at, v.customer_id, v.order_id, v.order_item_id, v.product_id, refund_amount: v.refund_amount::DOUBLE,
    v.refund_method, v.requested_at, v.return_id, v.return_reason, v.return_status, is_rescued, source_file
FROM ${landed_rows}
WHERE feed = 'returns'
