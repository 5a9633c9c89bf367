SELECT *, rate_rank:
    (row_number() OVER (PARTITION BY most_returned_category ORDER BY personal_return_rate_pct DESC, customer_id))::INT
FROM ${abuse_signals_extended}
WHERE most_returned_category IS NOT NULL
QUALIFY rate_rank <= 20
