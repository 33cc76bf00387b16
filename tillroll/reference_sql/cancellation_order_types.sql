-- uses prelude
lines AS (SELECT f.* FROM fact_order_items f SEMI JOIN stg_products p ON p.product_id = f.product_id),
o AS (
  SELECT order_id, count(*) AS items, count(*) FILTER (WHERE is_cancelled) AS c,
    round(sum(CAST(sale_price AS DECIMAL(18,2))), 2) AS v,
    round(coalesce(sum(CASE WHEN is_cancelled THEN CAST(sale_price AS DECIMAL(18,2)) END), 0), 2) AS vc,
    min(order_month) AS m
  FROM lines GROUP BY order_id
),
t AS (
  SELECT CASE WHEN c = 0 THEN 'None' WHEN c = items THEN 'Whole' ELSE 'Partial' END AS cancellation_type,
    count(*) AS orders, sum(items) AS items, sum(v) AS v, sum(vc) AS vc,
    count(*) FILTER (WHERE year(m) = 2019) AS y0, count(*) FILTER (WHERE year(m) = 2025) AS y1
  FROM o GROUP BY 1
)
SELECT cancellation_type, orders,
  CAST(round(CAST(CAST(100.0 * orders / sum(orders) OVER () AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS pct_of_orders,
  CAST(round(CAST(CAST(1.0 * items / orders AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_items_per_order,
  CAST(round(CAST(CAST(CAST(v AS DOUBLE) / orders AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_order_value,
  CAST(round(vc, 0) AS DOUBLE) AS revenue_lost,
  CAST(round(CAST(CAST(100.0 * y0 / nullif(sum(y0) OVER (), 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS pct_of_2019_orders,
  CAST(round(CAST(CAST(100.0 * y1 / nullif(sum(y1) OVER (), 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS pct_of_2025_orders
FROM t
