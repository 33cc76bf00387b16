-- over dim_customers
SELECT segment, count(*) AS customers, CAST(round(sum(CAST(net_revenue_to_date AS DECIMAL(18,2))), 0) AS DOUBLE) AS lifetime_value
FROM dim_customers WHERE is_current GROUP BY segment
