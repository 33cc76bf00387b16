-- over attribution_by_customer
SELECT channel, CAST(round(a, 0) AS DOUBLE) AS first_touch_revenue, CAST(round(b, 0) AS DOUBLE) AS last_touch_revenue, CAST(round(b - a, 0) AS DOUBLE) AS credit_gained_by_last_touch,
  CAST(round(CAST(CAST(100.0 * CAST(b - a AS DOUBLE) / nullif(CAST(a AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS pct_difference,
  CASE WHEN a > 0 AND b > 1.15 * a THEN 'Closer' WHEN a > 0 AND b < 0.85 * a THEN 'Introducer' ELSE 'Balanced' END AS channel_role,
  (SELECT CAST(round(CAST(CAST(100.0 * count(*) FILTER (WHERE models_disagree) / count(*) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) FROM attribution_by_customer) AS pct_of_customers_where_models_disagree,
  (SELECT CAST(round(CAST(CAST(avg(sessions_before_purchase) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) FROM attribution_by_customer) AS avg_sessions_before_first_purchase
FROM (
  SELECT channel, sum(first) AS a, sum(last) AS b
  FROM (
    SELECT first_touch_channel AS channel, CAST(lifetime_net_revenue AS DECIMAL(18,2)) AS first, 0 AS last FROM attribution_by_customer
    UNION ALL SELECT last_touch_channel, 0, CAST(lifetime_net_revenue AS DECIMAL(18,2)) FROM attribution_by_customer
  ) GROUP BY channel
)
