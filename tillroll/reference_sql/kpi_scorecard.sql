-- uses prelude
lines AS (
  SELECT *, CAST(date_trunc('week', order_date) AS DATE) AS week_start FROM fact_order_items
  WHERE CAST(date_trunc('week', order_date) AS DATE) <= DATE '2026-09-10'
),
hours AS (
  SELECT week_start, hours_ship_to_delivery AS h, row_number() OVER (PARTITION BY week_start ORDER BY hours_ship_to_delivery) AS rn,
    count(*) OVER (PARTITION BY week_start) AS n
  FROM lines WHERE hours_ship_to_delivery IS NOT NULL
),
med AS (SELECT week_start, min(h) FILTER (WHERE rn >= (n + 1) // 2) AS med FROM hours GROUP BY 1),
weekly AS (
  SELECT week_start,
    round(sum(CAST(net_revenue AS DECIMAL(18,2))), 2) AS rev,
    round(sum(CAST(gross_margin AS DECIMAL(18,2))), 2) AS margin,
    count(DISTINCT CASE WHEN is_net_sale THEN order_id END) AS orders,
    count(DISTINCT CASE WHEN is_net_sale THEN user_id END) AS active_customers,
    count(*) FILTER (WHERE is_net_sale) AS items_sold,
    round(sum(CAST(revenue_lost_to_cancellation AS DECIMAL(18,2))), 2) AS lost_cancel,
    round(sum(CAST(revenue_lost_to_return AS DECIMAL(18,2))), 2) AS lost_return,
    count(*) FILTER (WHERE is_cancelled) AS cancelled, count(*) FILTER (WHERE is_returned) AS returned,
    count(*) FILTER (WHERE NOT is_cancelled) AS shipped, count(*) AS all_lines,
    round(coalesce(sum(CASE WHEN customer_type = 'New' THEN CAST(net_revenue AS DECIMAL(18,2)) END), 0), 2) AS new_rev,
    round(coalesce(sum(CASE WHEN customer_type = 'Returning' THEN CAST(net_revenue AS DECIMAL(18,2)) END), 0), 2) AS ret_rev,
    count(DISTINCT CASE WHEN customer_type = 'New' AND is_net_sale THEN user_id END) AS new_customers
  FROM lines GROUP BY week_start
),
r AS (
  SELECT w.*, m.med, lag(rev) OVER (ORDER BY week_start) AS lw, lag(rev, 52) OVER (ORDER BY week_start) AS ly,
    avg(rev) OVER (ORDER BY week_start ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS a4
  FROM weekly w LEFT JOIN med m USING (week_start)
),
wbr AS (
SELECT week_start, CAST(rev AS DOUBLE) AS net_revenue, CAST(margin AS DOUBLE) AS gross_margin,
  CAST(round(CAST(CAST(100.0 * CAST(margin AS DOUBLE) / nullif(CAST(rev AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS margin_pct,
  orders, active_customers, items_sold,
  CAST(round(CAST(CAST(CAST(rev AS DOUBLE) / nullif(orders, 0) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_order_value,
  CAST(round(CAST(CAST(1.0 * items_sold / nullif(orders, 0) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS items_per_order,
  CAST(round(CAST(CAST(100.0 * returned / nullif(shipped, 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS return_rate_pct,
  CAST(round(CAST(CAST(100.0 * cancelled / nullif(all_lines, 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS cancellation_rate_pct,
  CAST(lost_cancel AS DOUBLE) AS revenue_lost_to_cancellation, CAST(lost_return AS DOUBLE) AS revenue_lost_to_return,
  new_customers, CAST(new_rev AS DOUBLE) AS revenue_from_new_customers, CAST(ret_rev AS DOUBLE) AS revenue_from_returning_customers,
  CAST(round(CAST(CAST(100.0 * CAST(new_rev AS DOUBLE) / nullif(CAST(rev AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS pct_revenue_from_new_customers,
  med AS median_hours_ship_to_delivery,
  CAST(lw AS DOUBLE) AS net_revenue_last_week,
  CAST(round(CAST(CAST(100.0 * CAST(rev - lw AS DOUBLE) / nullif(CAST(lw AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS revenue_wow_pct,
  CAST(ly AS DOUBLE) AS net_revenue_same_week_last_year,
  CAST(round(CAST(CAST(100.0 * CAST(rev - ly AS DOUBLE) / nullif(CAST(ly AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS revenue_yoy_pct,
  CAST(round(CAST(CAST(CAST(a4 AS DOUBLE) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS revenue_4_week_avg
FROM r
),
aged AS (SELECT *, row_number() OVER (ORDER BY week_start DESC) AS age FROM wbr),
t AS (
  SELECT sum(CASE WHEN age <= 12 THEN CAST(net_revenue AS DECIMAL(18,2)) ELSE 0 END) AS rev,
    sum(CASE WHEN age > 12 AND age <= 24 THEN CAST(net_revenue AS DECIMAL(18,2)) ELSE 0 END) AS rev_prev,
    sum(CASE WHEN age <= 12 THEN orders ELSE 0 END) AS orders, sum(CASE WHEN age > 12 AND age <= 24 THEN orders ELSE 0 END) AS orders_prev,
    sum(CASE WHEN age <= 12 THEN CAST(gross_margin AS DECIMAL(18,2)) ELSE 0 END) AS margin,
    sum(CASE WHEN age <= 12 THEN CAST(revenue_from_returning_customers AS DECIMAL(18,2)) ELSE 0 END) AS ret
  FROM aged
)
SELECT CAST(rev AS DOUBLE) AS net_revenue, CAST(rev_prev AS DOUBLE) AS net_revenue_previous,
  CAST(round(CAST(CAST(100.0 * CAST(rev - rev_prev AS DOUBLE) / nullif(CAST(rev_prev AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS net_revenue_change_pct,
  CAST(orders AS BIGINT) AS orders, CAST(orders_prev AS BIGINT) AS orders_previous,
  CAST(round(CAST(CAST(100.0 * (orders - orders_prev) / nullif(orders_prev, 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS orders_change_pct,
  CAST(round(CAST(CAST(100.0 * CAST(margin AS DOUBLE) / nullif(CAST(rev AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS margin_pct,
  CAST(round(CAST(CAST(100.0 * CAST(ret AS DOUBLE) / nullif(CAST(rev AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS returning_share_pct
FROM t
