WITH lines AS (
    SELECT DISTINCT ON (order_item_id) order_item_id, product_id, order_date
    FROM ${silver_order_items} JOIN ${silver_orders} USING (order_id)
    WHERE status = 'delivered' AND order_date IS NOT NULL
    ORDER BY order_date, order_id, product_id NULLS FIRST
), catalog AS (
    SELECT DISTINCT ON (product_id) product_id, product_category: category
    FROM ${silver_products}
    ORDER BY ingested_at DESC, brand DESC NULLS LAST, category DESC NULLS LAST
), outcomes AS (
    SELECT order_item_id, product_category, order_month: date_trunc('month', order_date)::TIMESTAMP,
        wait: min(requested_at::DATE - order_date::DATE), returned: count(return_id) > 0
    FROM lines LEFT JOIN catalog USING (product_id) LEFT JOIN ${silver_returns} USING (order_item_id)
    GROUP BY ALL
)
SELECT product_category, order_month, delivered_lines: count(*),
    returned_in_7_days_pct: 100 * count(*) FILTER (wait <= 7) / count(*),
    returned_in_14_days_pct: 100 * count(*) FILTER (wait <= 14) / count(*),
    returned_in_30_days_pct: 100 * count(*) FILTER (wait <= 30) / count(*),
    returned_pct: 100 * count(*) FILTER (returned) / count(*),
    is_settled: DATE '2026-04-17' - last_day(order_month) > 30
FROM outcomes
GROUP BY product_category, order_month
