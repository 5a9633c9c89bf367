SELECT v.customer_id, v.customer_name, v.email, v.phone, v.shipping_address, v.billing_address,
    signup_date: v.signup_date::DATE, v.loyalty_tier, v.region, is_rescued, source_file
FROM ${landed_rows}
WHERE feed = 'customers'
