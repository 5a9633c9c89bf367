SELECT * FROM ${landed_problems} WHERE feed NOT IN ('customers', 'products', 'return_policy')
