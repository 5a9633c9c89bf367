SELECT discount_amount: v.discount_amount::DOUBLE, v.item_status, v.order_id, v.order_item_id, v.product_id,
    quantity: v.quantity::BIGINT, unit_price: v.unit_price::DOUBLE, is_rescued, source_file
FROM ${landed_rows}
WHERE feed = 'order_items'
