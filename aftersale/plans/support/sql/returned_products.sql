SELECT request_id, customer_id, product_id, product_name, return_count: count(DISTINCT return_id),
    last_requested_at: max(requested_at)
FROM ${identified_requests} JOIN ${customer_returns} USING (customer_id)
WHERE intent = 'returned_products'
GROUP BY ALL
