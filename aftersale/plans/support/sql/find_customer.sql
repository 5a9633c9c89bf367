SELECT request_id, customer_id, customer_name, email, loyalty_tier,
    matched_by: CASE WHEN customer_id = typed THEN 'customer_id' WHEN email IS NOT NULL THEN 'email' END
FROM (SELECT request_id, typed: nullif(trim(customer_ref, ' '), '') FROM support_requests)
LEFT JOIN ${silver_customers} ON customer_id = typed OR email = lower(typed)
