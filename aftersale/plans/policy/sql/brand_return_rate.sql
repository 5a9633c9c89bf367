WITH brands AS (
    SELECT brand, order_count: count(DISTINCT order_id), return_count: count(DISTINCT return_id)
    FROM ${sales_and_returns}
    GROUP BY brand
)
SELECT *, return_rate_pct: 100 * return_count / order_count,
    rate_rank: (row_number() OVER (ORDER BY return_rate_pct DESC, brand NULLS LAST))::INT
FROM brands
WHERE order_count > 0
