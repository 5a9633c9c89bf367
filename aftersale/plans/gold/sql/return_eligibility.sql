SELECT customer_id, customer_name, order_id, order_date, days_since_order, order_item_id, product_id, product_name,
    category, sku, quantity, line_total, return_window_days,
    is_product_returnable: is_returnable IS NOT FALSE,
    is_eligible_for_return: is_product_returnable AND (days_since_order > return_window_days) IS NOT TRUE,
    eligibility_reason: CASE
        WHEN is_eligible_for_return THEN 'Eligible for return'
        WHEN is_product_returnable THEN printf('Return window of %d days has expired', return_window_days)
        ELSE 'This product category is non-returnable'
    END,
    days_remaining_to_return: greatest(return_window_days - days_since_order, 0),
    estimated_refund_amount: line_total
FROM (FROM ${silver_orders} WHERE status IN ('shipped', 'delivered'))
JOIN ${silver_customers} USING (customer_id)
JOIN ${silver_order_items} USING (order_id)
JOIN ${silver_products} USING (product_id)
