-- The newest delivered version of each customer, before any rule is applied.
SELECT DISTINCT ON (customer_id) *
FROM raw_customers
ORDER BY ingested_at DESC, source_file DESC,
    customer_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
    shipping_address DESC NULLS LAST, billing_address DESC NULLS LAST, signup_date DESC NULLS LAST,
    loyalty_tier DESC NULLS LAST, region DESC NULLS LAST
