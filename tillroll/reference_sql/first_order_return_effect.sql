-- uses prelude
live AS (
  SELECT user_id, order_id, min(order_date) AS d, bool_or(is_returned) AS ret, sum(CAST(sale_price AS DECIMAL(18,2))) AS v
  FROM fact_order_items WHERE is_cancelled = false AND user_id IS NOT NULL GROUP BY 1, 2
),
firsts AS (
  SELECT user_id, arg_min(d, (d, order_id)) AS d, arg_min(ret, (d, order_id)) AS ret, arg_min(v, (d, order_id)) AS v
  FROM live GROUP BY user_id
),
back AS (
  SELECT f.user_id, bool_or(n.order_date > f.d AND n.order_date <= f.d + 365) AS came
  FROM firsts f JOIN fact_order_items n ON n.user_id = f.user_id AND n.is_net_sale GROUP BY f.user_id
),
u AS (SELECT f.*, b.came FROM firsts f JOIN back b USING (user_id) WHERE f.d + 365 <= DATE '2026-08-31')
SELECT CASE WHEN ret THEN 'Returned' ELSE 'Kept' END AS first_order_experience, count(*) AS customers,
  CAST(round(CAST(CAST(CAST(sum(v) AS DOUBLE) / count(*) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_first_order_value,
  count(*) FILTER (WHERE came) AS came_back_within_a_year,
  CAST(round(CAST(CAST(100.0 * count(*) FILTER (WHERE came) / count(*) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS repeat_rate_pct
FROM u GROUP BY 1
