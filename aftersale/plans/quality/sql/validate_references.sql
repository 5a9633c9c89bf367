WITH ids AS (
    SELECT 'customers' AS table_name, customer_id FROM ${silver_customers}
    UNION ALL BY NAME SELECT 'products' AS table_name, product_id FROM ${silver_products}
    UNION ALL BY NAME SELECT 'orders' AS table_name, order_id, customer_id FROM ${silver_orders}
    UNION ALL BY NAME SELECT 'order_items' AS table_name, COLUMNS('_id$') FROM ${silver_order_items}
    UNION ALL BY NAME SELECT 'invoices' AS table_name, COLUMNS('_id$') FROM ${silver_invoices}
    UNION ALL BY NAME SELECT 'payments' AS table_name, invoice_id, order_id FROM ${silver_payments}
    UNION ALL BY NAME SELECT 'returns' AS table_name, COLUMNS('_id$') FROM ${silver_returns}
    UNION ALL BY NAME SELECT 'shipping' AS table_name, return_id FROM ${silver_shipping}
), uses AS (
    SELECT *, true AS used FROM ids UNPIVOT INCLUDE NULLS (id FOR column_name IN (COLUMNS('_id$')))
), links(table_name, column_name, parent) AS (
    VALUES ('orders', 'customer_id', 'customers'), ('order_items', 'order_id', 'orders'),
        ('order_items', 'product_id', 'products'), ('invoices', 'order_id', 'orders'),
        ('invoices', 'customer_id', 'customers'), ('payments', 'invoice_id', 'invoices'),
        ('payments', 'order_id', 'orders'), ('returns', 'order_id', 'orders'), ('returns', 'customer_id', 'customers'),
        ('returns', 'order_item_id', 'order_items'), ('returns', 'product_id', 'products'),
        ('shipping', 'return_id', 'returns')
), parents AS (
    SELECT parent: table_name, column_name, id, n: count(*) FROM uses GROUP BY ALL
)
SELECT table_name, column_name, row_count: count(used), null_rows: count(used) - count(id),
    orphan_rows: count(id) FILTER (n IS NULL), matched_rows: count(*) FILTER (n = 1),
    multiplied_rows: count(*) FILTER (n > 1)
FROM links LEFT JOIN uses USING (table_name, column_name) LEFT JOIN parents USING (parent, column_name, id)
GROUP BY ALL
