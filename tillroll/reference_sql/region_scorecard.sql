-- uses prelude
lines AS (
  SELECT f.*, u.region FROM fact_order_items f JOIN stg_users u USING (user_id)
),
h AS (
  SELECT region, hours_ship_to_delivery AS v, row_number() OVER (PARTITION BY region ORDER BY hours_ship_to_delivery) AS rn,
    count(*) OVER (PARTITION BY region) AS n
  FROM lines WHERE hours_ship_to_delivery IS NOT NULL
),
q AS (
  SELECT region, min(v) FILTER (WHERE rn >= (n + 1) // 2) AS p50, min(v) FILTER (WHERE rn >= (9 * n + 9) // 10) AS p90
  FROM h GROUP BY region
),
g AS (
  SELECT region, count(DISTINCT user_id) AS customers, count(*) FILTER (WHERE is_net_sale) AS items_sold,
    sum(CAST(net_revenue AS DECIMAL(18,2))) AS rev, sum(CAST(gross_margin AS DECIMAL(18,2))) AS margin,
    count(*) FILTER (WHERE is_returned) AS ret, count(*) FILTER (WHERE NOT is_cancelled) AS shipped,
    count(*) FILTER (WHERE is_cancelled) AS can, count(*) AS all_lines
  FROM lines GROUP BY region
)
SELECT g.region, customers, items_sold, CAST(round(rev, 0) AS DOUBLE) AS net_revenue, CAST(round(margin, 0) AS DOUBLE) AS gross_margin,
  CAST(round(CAST(CAST(100.0 * CAST(rev AS DOUBLE) / CAST(sum(rev) OVER () AS DOUBLE) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS pct_of_revenue,
  CAST(round(CAST(CAST(CAST(rev AS DOUBLE) / customers AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS revenue_per_customer,
  q.p50 AS median_hours_ship_to_delivery, q.p90 AS p90_hours_ship_to_delivery,
  CAST(round(CAST(CAST(100.0 * ret / nullif(shipped, 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS return_rate_pct,
  CAST(round(CAST(CAST(100.0 * can / all_lines AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS cancellation_rate_pct
FROM g LEFT JOIN q USING (region)
