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
top AS (
  SELECT category, department FROM perf GROUP BY 1, 2
  ORDER BY sum(CAST(net_revenue AS DECIMAL(18,2))) DESC, category, department LIMIT 10
)
SELECT p.order_month, p.category, p.department, CAST(round(CAST(p.net_revenue AS DECIMAL(18,2)), 0) AS DOUBLE) AS net_revenue,
  CAST(round(CAST(p.net_revenue_same_month_last_year AS DECIMAL(18,2)), 0) AS DOUBLE) AS same_month_last_year,
  CAST(round(CAST(CAST(100.0 * (p.net_revenue - p.net_revenue_same_month_last_year) / nullif(p.net_revenue_same_month_last_year, 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS yoy_growth_pct,
  CAST(round(CAST(p.revenue_3_month_avg AS DECIMAL(18,2)), 0) AS DOUBLE) AS revenue_3_month_avg,
  p.pct_of_company_revenue, p.items_sold
FROM perf p SEMI JOIN top t ON t.category = p.category AND t.department = p.department
WHERE p.order_month > DATE '2025-09-01'
