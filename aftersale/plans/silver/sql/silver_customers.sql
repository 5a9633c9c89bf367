SELECT customer_id, customer_name, lower(trim(email, ' ')) AS email, '***-***-' || phone[-4:] AS phone_masked,
    shipping_address, billing_address, signup_date, loyalty_tier, region, ingested_at
FROM ${newest_customers}
WHERE customer_id IS NOT NULL AND email IS NOT NULL
