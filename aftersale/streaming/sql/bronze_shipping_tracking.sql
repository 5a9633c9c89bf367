SELECT v.carrier, v.estimated_delivery, v.last_update, v.order_id, v.return_id, v.status, v.tracking_id,
    v.tracking_number, is_rescued, source_file
FROM ${landed_rows}
WHERE feed = 'shipping_tracking'
