SELECT v.product_id, v.product_name, v.category, v.subcategory, v.brand, price: v.price::DOUBLE, v.sku,
    return_window_days: v.return_window_days::INT, is_returnable: v.is_returnable::BOOLEAN, is_rescued, source_file
FROM ${landed_rows}
WHERE feed = 'products'
