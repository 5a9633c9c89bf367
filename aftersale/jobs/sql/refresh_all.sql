-- The landed rows take the place of the raw tables.
WITH run AS (SELECT file_mod_time: TIMESTAMP '9999-01-01', ingested_at: TIMESTAMP '9999-01-01'),
    raw_customers AS (FROM ${bronze_customers}, run),
    raw_products AS (FROM ${bronze_products}, run),
    raw_orders AS (FROM ${bronze_orders}, run),
    raw_order_items AS (FROM ${bronze_order_items}, run),
    raw_invoices AS (FROM ${bronze_invoices}, run),
    raw_payments AS (FROM ${bronze_payments}, run),
    raw_returns AS (FROM ${bronze_returns}, run),
    raw_return_policy AS (FROM ${bronze_return_policy}, run),
    raw_shipping_tracking AS (FROM ${bronze_shipping_tracking}, run)
SELECT * FROM ${layer_row_counts}
