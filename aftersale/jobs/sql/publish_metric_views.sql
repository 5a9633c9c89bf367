WITH order_rows AS (SELECT *, grain: 1 FROM ${customer_orders}),
    return_rows AS (SELECT *, grain: 1 FROM ${customer_returns}),
    invoice_rows AS (SELECT *, grain: 1 FROM ${invoice_details}),
    analysis_rows AS (SELECT *, grain: 1 FROM ${return_analysis}),
    totals AS (
        SELECT view_name: 'order_metrics', grain, measures: to_json(m) FROM ${order_measures} m
        UNION ALL SELECT 'return_metrics', grain, to_json(m) FROM ${return_measures} m
        UNION ALL SELECT 'invoice_metrics', grain, to_json(m) FROM ${invoice_measures} m
        UNION ALL SELECT 'policy_metrics', grain, to_json(m) FROM ${policy_measures} m
    )
SELECT view_name, measure_name, measure_value: (measures ->> measure_name)::DOUBLE
FROM (SELECT *, measure_name: unnest(json_keys(measures)) FROM totals WHERE grain IS NULL)
WHERE measure_name <> 'grain'
