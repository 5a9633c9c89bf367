WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email' AS kind, lower(trim(email, ' ')) AS detail FROM raw_customers
    UNION
    SELECT customer_id, 'address', lower(trim(shipping_address, ' ')) FROM raw_customers
    UNION
    SELECT customer_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM raw_customers
    WHERE length(digits) >= 7
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM contacts a JOIN contacts b USING (kind, detail)
    WHERE detail <> '' AND a.customer_id <> b.customer_id
), reach(customer_id, reached) AS (
    SELECT one, one FROM links
    UNION
    SELECT customer_id, other FROM reach JOIN links ON one = reached
), members AS (
    SELECT customer_id, group_id: min(reached) FROM reach GROUP BY ALL
), totals AS (
    SELECT group_id, account_count: count(DISTINCT members.customer_id), group_orders: count(DISTINCT order_id),
        group_returns: count(DISTINCT return_id)
    FROM members LEFT JOIN ${silver_orders} USING (customer_id) LEFT JOIN ${silver_returns} USING (order_id)
    GROUP BY ALL
)
SELECT customer_id, group_id, account_count, group_orders, group_returns,
    group_risk_level: CASE
        WHEN group_returns < 3 THEN NULL
        WHEN 100 * group_returns > 50 * group_orders THEN 'high_risk'
        WHEN 100 * group_returns > 30 * group_orders THEN 'medium_risk'
        ELSE 'low_risk'
    END
FROM members JOIN totals USING (group_id)
