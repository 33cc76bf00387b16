-- uses prelude
orders AS (
  SELECT user_id, order_id, min(order_date) AS d FROM fact_order_items WHERE is_net_sale AND user_id IS NOT NULL GROUP BY 1, 2
),
seq AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY d, order_id) AS k FROM orders),
t AS (
  SELECT f.user_id, f.d AS first_d, s.d - f.d AS gap, year(f.d) AS cohort_year
  FROM seq f LEFT JOIN seq s ON s.user_id = f.user_id AND s.k = 2 WHERE f.k = 1
),
rev AS (
  SELECT t.user_id, sum(CASE WHEN o.order_date <= t.first_d + 365 THEN CAST(o.net_revenue AS DECIMAL(18,2)) END) AS r
  FROM t JOIN fact_order_items o ON o.user_id = t.user_id AND o.is_net_sale GROUP BY t.user_id
),
w AS (
  SELECT t.*, coalesce(rev.r, 0) AS r, t.first_d + 90 <= DATE '2026-08-31' AS o90, t.first_d + 180 <= DATE '2026-08-31' AS o180,
    t.first_d + 365 <= DATE '2026-08-31' AS o365
  FROM t JOIN rev USING (user_id)
),
med AS (
  SELECT cohort_year, min(gap) FILTER (WHERE rn >= (n + 1) // 2) AS m FROM (
    SELECT cohort_year, gap, row_number() OVER (PARTITION BY cohort_year ORDER BY gap) AS rn,
      count(*) OVER (PARTITION BY cohort_year) AS n FROM w WHERE o365 AND gap <= 365) GROUP BY cohort_year
)
SELECT CAST(w.cohort_year AS BIGINT) AS cohort_year, count(*) AS customers_acquired, count(*) FILTER (WHERE o365) AS customers_with_full_year,
  CAST(round(CAST(CAST(100.0 * count(*) FILTER (WHERE o90 AND gap <= 90) / nullif(count(*) FILTER (WHERE o90), 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS repeat_by_month_3_pct,
  CAST(round(CAST(CAST(100.0 * count(*) FILTER (WHERE o180 AND gap <= 180) / nullif(count(*) FILTER (WHERE o180), 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS repeat_by_month_6_pct,
  CAST(round(CAST(CAST(100.0 * count(*) FILTER (WHERE o365 AND gap <= 365) / nullif(count(*) FILTER (WHERE o365), 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS repeat_by_month_12_pct,
  CAST(round(CAST(CAST(CAST(sum(r) FILTER (WHERE o365) AS DOUBLE) / nullif(count(*) FILTER (WHERE o365), 0) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS revenue_per_customer_first_12m,
  CAST(max(med.m) AS BIGINT) AS median_days_to_second_order
FROM w LEFT JOIN med USING (cohort_year) GROUP BY w.cohort_year
