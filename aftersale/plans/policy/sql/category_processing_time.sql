SELECT product_category, total_returns: count(DISTINCT return_id), avg_days_to_process: avg(days_in_process)
FROM ${customer_returns}
GROUP BY product_category
