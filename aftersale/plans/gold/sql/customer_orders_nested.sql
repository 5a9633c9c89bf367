WITH nested AS (
    SELECT order_id,
        list(
            struct_pack(product_name, category, quantity, unit_price, discount := discount_amount, line_total, sku)
            ORDER BY product_name NULLS FIRST, category NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST,
                discount_amount NULLS FIRST, line_total NULLS FIRST, sku NULLS FIRST
        ) AS line_items
    FROM ${silver_order_items} LEFT JOIN ${silver_products} USING (product_id)
    GROUP BY ALL
)
SELECT * FROM ${customer_orders} LEFT JOIN nested USING (order_id)
