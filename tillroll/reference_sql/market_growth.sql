-- uses prelude
lines AS (
  SELECT f.*, u.market, u.region, CAST(year(f.order_date) AS BIGINT) AS order_year
  FROM fact_order_items f JOIN stg_users u USING (user_id) WHERE f.order_date <= DATE '2026-08-31'
),
y AS (
  SELECT market, order_year, min(region) AS region, round(sum(CAST(net_revenue AS DECIMAL(18,2))), 0) AS rev,
    count(DISTINCT user_id) AS cust
  FROM lines GROUP BY 1, 2
),
m AS (
  SELECT market, region,
    coalesce(sum(CASE WHEN order_year = 2021 THEN rev END), 0) AS r0,
    coalesce(sum(CASE WHEN order_year = 2023 THEN rev END), 0) AS r1,
    coalesce(sum(CASE WHEN order_year = 2025 THEN rev END), 0) AS r2,
    coalesce(sum(CASE WHEN order_year = 2025 THEN cust END), 0) AS c2
  FROM y GROUP BY 1, 2
),
r AS (SELECT *, rank() OVER (ORDER BY r2 DESC) AS rk, row_number() OVER (ORDER BY r2 DESC, market, region) AS rn FROM m)
SELECT market, region, CAST(r0 AS DOUBLE) AS revenue_2021, CAST(r1 AS DOUBLE) AS revenue_2023, CAST(r2 AS DOUBLE) AS revenue_2025,
  CAST(round(CAST(CAST(100.0 * CAST(r2 - r0 AS DOUBLE) / nullif(CAST(r0 AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS growth_2021_to_2025_pct,
  CAST(c2 AS BIGINT) AS active_customers_2025, rk AS rank_by_2025_revenue
FROM r WHERE rn <= 15
