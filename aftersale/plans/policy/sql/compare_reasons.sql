WITH reasons AS (
    SELECT return_reason,
        electronics_returns: count(DISTINCT return_id) FILTER (product_category = 'Electronics'),
        clothing_returns: count(DISTINCT return_id) FILTER (product_category = 'Clothing')
    FROM ${customer_returns}
    WHERE product_category IN ('Electronics', 'Clothing')
    GROUP BY return_reason
)
SELECT return_reason,
    electronics_returns, electronics_pct: 100 * electronics_returns / nullif(sum(electronics_returns) OVER (), 0),
    clothing_returns, clothing_pct: 100 * clothing_returns / nullif(sum(clothing_returns) OVER (), 0)
FROM reasons
