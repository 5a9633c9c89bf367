WITH counts(table_name, raw_rows, row_count) AS (
    VALUES ('customers', (SELECT count(*) FROM raw_customers), (SELECT count(*) FROM ${silver_customers})),
        ('products', (SELECT count(*) FROM raw_products), (SELECT count(*) FROM ${silver_products})),
        ('orders', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM ${silver_orders})),
        ('order_items', (SELECT count(*) FROM raw_order_items), (SELECT count(*) FROM ${silver_order_items})),
        ('invoices', (SELECT count(*) FROM raw_invoices), (SELECT count(*) FROM ${silver_invoices})),
        ('payments', (SELECT count(*) FROM raw_payments), (SELECT count(*) FROM ${silver_payments})),
        ('returns', (SELECT count(*) FROM raw_returns), (SELECT count(*) FROM ${silver_returns})),
        ('shipping', (SELECT count(*) FROM raw_shipping_tracking), (SELECT count(*) FROM ${silver_shipping}))
)
SELECT table_name, raw_rows,
    superseded_rows: if(table_name = 'customers', raw_rows - customer_ids, 0),
    dropped_rows: raw_rows - superseded_rows - row_count,
    row_count
FROM (SELECT *, customer_ids: (SELECT count(*) FROM ${newest_customers}) FROM counts)
