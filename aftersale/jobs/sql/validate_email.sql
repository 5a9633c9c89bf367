SELECT customer_id, email, is_valid: len(split(email, '@')) = 2 AND email LIKE '_%@_%._%'
FROM ${silver_customers}
