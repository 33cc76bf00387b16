-- uses prelude
fs AS (
  SELECT *, CASE WHEN reached_purchase THEN 5 WHEN reached_cart THEN 4 WHEN reached_product THEN 3
                 WHEN reached_department THEN 2 ELSE 1 END AS deepest_step
  FROM fact_sessions
),
g AS (
  SELECT browser, count(*) AS sessions, count(*) FILTER (WHERE reached_cart) AS carts,
    count(*) FILTER (WHERE reached_purchase) AS purch, count(*) FILTER (WHERE deepest_step = 1) AS landing,
    count(*) FILTER (WHERE deepest_step = 4) AS at_cart
  FROM fs GROUP BY browser
)
SELECT browser, sessions,
  CAST(round(CAST(CAST(100.0 * sessions / sum(sessions) OVER () AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS pct_of_traffic,
  CAST(round(CAST(CAST(100.0 * purch / sessions AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS conversion_pct,
  CAST(round(CAST(CAST(100.0 * purch / nullif(carts, 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS cart_to_purchase_pct,
  CAST(round(CAST(CAST(100.0 * purch / sessions - 100.0 * sum(purch) OVER () / sum(sessions) OVER () AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS conversion_vs_site_avg_pts,
  CAST(round(CAST(CAST(100.0 * landing / sessions AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS pct_left_at_landing,
  CAST(round(CAST(CAST(100.0 * at_cart / sessions AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS pct_abandoned_at_cart
FROM g
