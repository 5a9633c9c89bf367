WITH judged AS (
    SELECT line.*, conditions_text,
        days: coalesce(line.return_window_days, policy.return_window_days, 30),
        fee: ifnull(restocking_fee_pct, 0),
        final_sale: is_final_sale IS TRUE,
        reason: CASE
            WHEN final_sale THEN 'Item is a final sale and cannot be returned'
            WHEN NOT is_product_returnable THEN 'This product category is non-returnable'
            WHEN days_since_order > days THEN printf('Return window of %d days has expired', days)
            WHEN order_item_id IN (SELECT order_item_id FROM ${silver_returns} WHERE return_status <> 'rejected')
                THEN 'A return has already been submitted for this item'
            ELSE 'Eligible for return'
        END
    FROM ${return_eligibility} line LEFT JOIN raw_return_policy policy ON policy.product_category = line.category
)
SELECT customer_id, customer_name, order_id, order_date, days_since_order, order_item_id, product_id, product_name,
    category, sku, quantity, line_total, return_window_days: days, restocking_fee_pct: fee, is_product_returnable,
    is_final_sale: final_sale, return_conditions: conditions_text,
    is_eligible_for_return: reason = 'Eligible for return', eligibility_reason: reason,
    days_remaining_to_return: greatest(days - days_since_order, 0),
    estimated_refund_amount: try_cast(round(line_total * (100 - fee) * 0.01, 2) AS DECIMAL(12, 2))
FROM judged
