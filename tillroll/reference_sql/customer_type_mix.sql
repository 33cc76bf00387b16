-- over fact_order_items
SELECT customer_type, count(*) AS items, CAST(round(sum(CAST(net_revenue AS DECIMAL(18,2))), 0) AS DOUBLE) AS net_revenue
FROM fact_order_items WHERE is_net_sale GROUP BY customer_type
