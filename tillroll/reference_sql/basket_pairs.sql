-- uses prelude
cats AS (
  SELECT DISTINCT f.order_id, p.category FROM fact_order_items f JOIN stg_products p USING (product_id) WHERE f.is_net_sale
),
tot AS (SELECT count(DISTINCT order_id) AS total_orders FROM cats),
single AS (SELECT category, count(*) AS n FROM cats GROUP BY category),
pairs AS (
  SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders_with_both
  FROM cats a JOIN cats b ON a.order_id = b.order_id AND a.category < b.category GROUP BY 1, 2
)
SELECT category_a, category_b, orders_with_both, sa.n AS orders_with_a, sb.n AS orders_with_b, total_orders,
  CAST(round(CAST(CAST(100.0 * orders_with_both / total_orders AS VARCHAR) AS DECIMAL(38,12)), 3) AS DOUBLE) AS support_pct,
  CAST(round(CAST(CAST(100.0 * orders_with_both / sa.n AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS confidence_a_to_b_pct,
  CAST(round(CAST(CAST(1.0 * sa.n * sb.n / total_orders AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS expected_if_unrelated,
  CAST(round(CAST(CAST((1.0 * orders_with_both / total_orders) / ((1.0 * sa.n / total_orders) * (1.0 * sb.n / total_orders)) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS lift
FROM pairs JOIN single sa ON sa.category = category_a JOIN single sb ON sb.category = category_b CROSS JOIN tot
