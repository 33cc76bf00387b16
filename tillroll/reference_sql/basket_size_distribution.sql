-- uses prelude
o AS (
  SELECT order_id, count(*) AS items, sum(CAST(net_revenue AS DECIMAL(18,2))) AS v
  FROM fact_order_items WHERE is_net_sale GROUP BY order_id
),
g AS (
  SELECT CASE WHEN items = 1 THEN '1 item' WHEN items = 2 THEN '2 items' WHEN items = 3 THEN '3 items'
              ELSE '4 or more items' END AS basket_size, count(*) AS orders, sum(v) AS rev
  FROM o GROUP BY 1
)
SELECT basket_size, orders,
  CAST(round(CAST(CAST(100.0 * orders / sum(orders) OVER () AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS pct_of_orders,
  CAST(round(CAST(CAST(CAST(rev AS DOUBLE) / orders AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_order_value,
  CAST(round(rev, 0) AS DOUBLE) AS net_revenue,
  CAST(round(CAST(CAST(100.0 * CAST(rev AS DOUBLE) / CAST(sum(rev) OVER () AS DOUBLE) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS pct_of_revenue
FROM g
