-- over dim_customers
SELECT * EXCLUDE (valid_to, is_current) FROM dim_customers WHERE is_current
