-- uses prelude
orders AS (
  SELECT o.user_id, o.order_id, min(o.order_date) AS order_date, sum(CAST(o.net_revenue AS DECIMAL(18,2))) AS rev
  FROM stg_order_items o SEMI JOIN stg_users u ON o.user_id = u.user_id
  WHERE o.is_cancelled = false GROUP BY 1, 2
),
firsts AS (SELECT user_id, min(order_date) AS first_order FROM orders GROUP BY 1),
spine AS (
  SELECT u.user_id, CAST(m AS DATE) AS month_start
  FROM stg_users u LEFT JOIN firsts f USING (user_id),
  LATERAL (SELECT unnest(generate_series(CAST(date_trunc('month', least(u.signup_date, coalesce(f.first_order, u.signup_date))) AS TIMESTAMP), TIMESTAMP '2026-09-01', INTERVAL 1 MONTH)) AS m)
),
monthly AS (
  SELECT user_id, CAST(date_trunc('month', order_date) AS DATE) AS month_start, count(*) AS n, sum(rev) AS rev, max(order_date) AS last
  FROM orders GROUP BY 1, 2
),
state AS (
SELECT s.user_id, s.month_start, CAST(last_day(s.month_start) AS DATE) AS month_end,
  coalesce(m.n, 0) AS orders_in_month, CAST(coalesce(m.rev, 0) AS DOUBLE) AS revenue_in_month,
  CAST(sum(coalesce(m.n, 0)) OVER w AS BIGINT) AS cum_orders,
  CAST(round(sum(coalesce(m.rev, 0)) OVER w, 2) AS DOUBLE) AS cum_net_revenue,
  max(m.last) OVER w AS last_order_date
FROM spine s LEFT JOIN monthly m USING (user_id, month_start)
WINDOW w AS (PARTITION BY s.user_id ORDER BY s.month_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)

),
ranked AS (
  SELECT month_start, cum_net_revenue, count(*) OVER (PARTITION BY month_start) AS n,
    row_number() OVER (PARTITION BY month_start ORDER BY cum_net_revenue) AS rn
  FROM state WHERE cum_net_revenue > 0
),
vip AS (
SELECT month_start, max(n) AS customers, min(cum_net_revenue) FILTER (WHERE rn >= (9 * n + 9) // 10) AS vip_cutoff
FROM ranked GROUP BY month_start
),
seg AS (
  SELECT s.*, CAST(s.month_end - s.last_order_date AS BIGINT) AS days_since_last_order, v.vip_cutoff,
    CASE WHEN s.cum_orders = 0 THEN 'Prospect'
      WHEN (s.month_end - s.last_order_date) <= 90 AND s.cum_net_revenue >= v.vip_cutoff THEN 'VIP'
      WHEN s.cum_orders = 1 AND (s.month_end - s.last_order_date) <= 90 THEN 'New'
      WHEN (s.month_end - s.last_order_date) <= 90 THEN 'Active'
      WHEN (s.month_end - s.last_order_date) <= 180 THEN 'Cooling'
      WHEN (s.month_end - s.last_order_date) <= 365 THEN 'At risk'
      ELSE 'Lapsed' END AS segment
  FROM state s LEFT JOIN vip v USING (month_start)
),
final_rows AS (SELECT * FROM seg)
SELECT * FROM final_rows
