-- uses prelude
net AS (SELECT user_id, order_month, net_revenue FROM fact_order_items WHERE is_net_sale AND user_id IS NOT NULL),
cohorts AS (SELECT user_id, min(order_month) AS cohort_month FROM net GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY cohort_month),
cells AS (
  SELECT c.cohort_month,
    (year(n.order_month) - year(c.cohort_month)) * 12 + month(n.order_month) - month(c.cohort_month) AS months_since_first_purchase,
    count(DISTINCT n.user_id) AS active_customers,
    sum(CAST(n.net_revenue AS DECIMAL(18,2))) AS rev
  FROM net n JOIN cohorts c USING (user_id)
  WHERE c.cohort_month <= DATE '2026-08-01' AND n.order_month <= DATE '2026-08-01'
  GROUP BY 1, 2
)
SELECT cells.cohort_month, CAST(year(cells.cohort_month) AS BIGINT) AS cohort_year, s.cohort_customers,
  CAST(months_since_first_purchase AS BIGINT) AS months_since_first_purchase, active_customers,
  CAST(round(CAST(CAST(100.0 * active_customers / s.cohort_customers AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS retention_pct,
  CAST(round(rev, 2) AS DOUBLE) AS net_revenue,
  CAST(round(CAST(CAST(CAST(rev AS DOUBLE) / s.cohort_customers AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS revenue_per_cohort_customer,
  CAST(round(CAST(CAST(CAST(sum(rev) OVER (PARTITION BY cells.cohort_month ORDER BY months_since_first_purchase) AS DOUBLE) / s.cohort_customers AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS cumulative_revenue_per_customer
FROM cells JOIN sizes s USING (cohort_month)
