-- uses prelude
m AS (
  SELECT p.category, p.department, f.order_month, round(sum(CAST(f.net_revenue AS DECIMAL(18,2))), 2) AS rev,
    round(sum(CAST(f.gross_margin AS DECIMAL(18,2))), 2) AS margin, count(*) AS items_sold,
    count(DISTINCT f.user_id) AS customers
  FROM fact_order_items f JOIN stg_products p USING (product_id)
  WHERE f.is_net_sale AND f.order_month <= DATE '2026-08-01' GROUP BY 1, 2, 3
),
perf AS (
SELECT category, department, order_month, CAST(year(order_month) AS BIGINT) AS order_year,
  CAST(rev AS DOUBLE) AS net_revenue, CAST(margin AS DOUBLE) AS gross_margin, items_sold, customers,
  CAST(lag(rev, 12) OVER w AS DOUBLE) AS net_revenue_same_month_last_year,
  CAST(lag(rev, 1) OVER w AS DOUBLE) AS net_revenue_previous_month,
  CAST(round(CAST(CAST(CAST(sum(rev) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DECIMAL(38,10))
             / count(rev) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS revenue_3_month_avg,
  CAST(round(CAST(CAST(CAST(rev AS DECIMAL(38,10)) * 100 / sum(rev) OVER (PARTITION BY order_month) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS pct_of_company_revenue
FROM m
WINDOW w AS (PARTITION BY category, department ORDER BY order_month)
),
yearly AS (
  SELECT category, department,
    coalesce(sum(CASE WHEN order_year = 2021 THEN CAST(net_revenue AS DECIMAL(18,2)) END), 0) AS r0,
    coalesce(sum(CASE WHEN order_year = 2023 THEN CAST(net_revenue AS DECIMAL(18,2)) END), 0) AS r1,
    coalesce(sum(CASE WHEN order_year = 2025 THEN CAST(net_revenue AS DECIMAL(18,2)) END), 0) AS r2,
    coalesce(sum(CASE WHEN order_year = 2025 THEN CAST(gross_margin AS DECIMAL(18,2)) END), 0) AS m2
  FROM perf GROUP BY 1, 2
),
wg AS (
  SELECT *,
    CAST(round(CAST(CAST(100.0 * CAST(r2 - r0 AS DOUBLE) / nullif(CAST(r0 AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS growth_pct,
    CAST(round(CAST(CAST(100.0 * CAST(sum(r2) OVER () - sum(r0) OVER () AS DOUBLE) / nullif(CAST(sum(r0) OVER () AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS company_growth_pct,
    CAST(round(CAST(CAST(100.0 * CAST(r0 AS DOUBLE) / CAST(sum(r0) OVER () AS DOUBLE) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS share_2021_pct,
    CAST(round(CAST(CAST(100.0 * CAST(r2 AS DOUBLE) / CAST(sum(r2) OVER () AS DOUBLE) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS share_2025_pct,
    CAST(round(CAST(CAST(100.0 * CAST(m2 AS DOUBLE) / nullif(CAST(r2 AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS margin_pct_2025
  FROM yearly
),
kept AS (SELECT * FROM wg WHERE r0 > 0)
SELECT category, department, CAST(round(r0, 0) AS DOUBLE) AS revenue_2021, CAST(round(r1, 0) AS DOUBLE) AS revenue_2023,
  CAST(round(r2, 0) AS DOUBLE) AS revenue_2025, growth_pct, company_growth_pct,
  CAST(round(CAST(CAST(growth_pct - company_growth_pct AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS growth_vs_company_pts,
  share_2021_pct, share_2025_pct, CAST(round(CAST(CAST(share_2025_pct - share_2021_pct AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS share_shift_pts, margin_pct_2025,
  rank() OVER (ORDER BY r2 DESC) AS rank_by_size,
  CASE WHEN CAST(round(CAST(CAST(growth_pct - company_growth_pct AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) >= 50 THEN 'Buy deeper'
       WHEN CAST(round(CAST(CAST(growth_pct - company_growth_pct AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) >= 0 THEN 'Hold'
       WHEN CAST(round(CAST(CAST(growth_pct - company_growth_pct AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) >= -50 THEN 'Watch' ELSE 'Cut back' END AS buying_recommendation
FROM kept
