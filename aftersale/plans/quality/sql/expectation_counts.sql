WITH rules AS (
    SELECT table_name, unnest(names) AS rule_name
    FROM (
        VALUES ('customers', ['valid_customer_id', 'valid_email']), ('products', ['valid_product_id']),
            ('orders', ['valid_order_id', 'valid_status']), ('order_items', ['valid_item']),
            ('invoices', ['valid_invoice']), ('payments', ['valid_payment', 'valid_pay_status']),
            ('returns', ['valid_return', 'valid_ret_status']), ('shipping', ['valid_tracking'])
    ) AS listed(table_name, names)
)
SELECT table_name, rule_name, passed_rows: count(*) FILTER (verdicts[rule_name]),
    failed_rows: count(*) FILTER (NOT verdicts[rule_name])
FROM rules LEFT JOIN ${rule_verdicts} USING (table_name)
GROUP BY ALL
