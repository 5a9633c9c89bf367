SELECT nullif(COLUMNS(['customer_id', 'customer_name', 'email', 'phone', 'shipping_address', 'billing_address']), ''),
    signup_date, nullif(COLUMNS(['loyalty_tier', 'region']), '')
FROM raw_customers
