WITH lines AS (
    SELECT order_id, line_count: count(*), subtotal: sum(ifnull(line_total, 0))::DECIMAL(22, 2)
    FROM ${silver_order_items}
    GROUP BY ALL
)
SELECT *, tax_amount: round(subtotal * 0.08, 2)::DECIMAL(22, 2),
    shipping_cost: if(subtotal < 50, 5.99, 0)::DECIMAL(10, 2),
    total_amount: (subtotal + tax_amount + shipping_cost)::DECIMAL(22, 2)
FROM lines
