WITH pairs AS (
    SELECT o.customer_id, days_since_order, return_status, days_in_process, product_id
    FROM ${silver_orders} o JOIN ${silver_returns} USING (order_id)
), fresh AS (
    SELECT customer_id,
        same_day_return_requests: count(*) FILTER (return_status = 'requested' AND days_in_process < 1),
        returns_within_2_days: count(*) FILTER (days_since_order <= 2)
    FROM pairs
    GROUP BY ALL
), per_category AS (
    SELECT customer_id, category, times: count(*)
    FROM pairs JOIN ${silver_products} USING (product_id)
    WHERE category IS NOT NULL
    GROUP BY ALL
), favourites AS (
    SELECT customer_id, categories: list(category ORDER BY category),
        most_returned_category: first(category ORDER BY times DESC, category)
    FROM per_category
    GROUP BY ALL
)
SELECT signals.*, same_day_return_requests, returns_within_2_days, returned_categories: ifnull(categories, []),
    most_returned_category
FROM ${abuse_signals} signals JOIN fresh USING (customer_id) LEFT JOIN favourites USING (customer_id)
