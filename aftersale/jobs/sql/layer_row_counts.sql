WITH silver AS (SELECT * FROM ${silver_refresh})
SELECT layer: 'gold', * FROM ${gold_refresh}
UNION ALL SELECT 'silver', table_name, row_count, NULL FROM silver
UNION ALL SELECT 'bronze', replace(table_name, 'shipping', 'shipping_tracking'), raw_rows, NULL FROM silver
UNION ALL SELECT 'bronze', 'return_policy', count(*), NULL FROM raw_return_policy
