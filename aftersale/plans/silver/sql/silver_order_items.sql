SELECT order_item_id, order_id, product_id, try_cast(quantity AS INT) AS quantity,
    try_cast(COLUMNS(['unit_price', 'discount_amount'])::VARCHAR AS DECIMAL(10, 2)),
    try_cast((quantity * unit_price - ifnull(discount_amount, 0))::VARCHAR AS DECIMAL(12, 2)) AS line_total,
    item_status, ingested_at
FROM raw_order_items
WHERE order_item_id IS NOT NULL AND order_id IS NOT NULL
