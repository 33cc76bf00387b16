-- uses prelude
buyers AS (
  SELECT user_id, min(order_date) AS first_order_date, sum(CAST(net_revenue AS DECIMAL(18,2))) AS rev,
    sum(CAST(gross_margin AS DECIMAL(18,2))) AS margin, count(DISTINCT order_id) AS lifetime_orders
  FROM fact_order_items WHERE is_net_sale AND user_id IS NOT NULL GROUP BY user_id
),
touches AS (
  SELECT b.user_id, s.session_start_ts, s.session_id, s.channel
  FROM buyers b JOIN fact_sessions s ON s.user_id = b.user_id AND s.session_date <= b.first_order_date
),
agg AS (
  SELECT user_id, arg_min(channel, (session_start_ts, session_id)) AS first_touch_channel,
    arg_max(channel, (session_start_ts, session_id)) AS last_touch_channel, count(*) AS sessions_before_purchase
  FROM touches GROUP BY user_id
),
abc AS (
SELECT a.user_id, b.first_order_date, a.first_touch_channel, a.last_touch_channel,
  a.first_touch_channel <> a.last_touch_channel AS models_disagree, a.sessions_before_purchase,
  CAST(b.rev AS DOUBLE) AS lifetime_net_revenue, CAST(b.margin AS DOUBLE) AS lifetime_gross_margin, b.lifetime_orders,
  u.signup_channel
FROM agg a JOIN buyers b USING (user_id) LEFT JOIN stg_users u USING (user_id)
),
credits AS (
  SELECT 'First touch' AS model, first_touch_channel AS channel, lifetime_net_revenue AS r, lifetime_gross_margin AS m FROM abc
  UNION ALL SELECT 'Last touch', last_touch_channel, lifetime_net_revenue, lifetime_gross_margin FROM abc
  UNION ALL SELECT 'Signup', signup_channel, lifetime_net_revenue, lifetime_gross_margin FROM abc
),
g AS (
  SELECT model, channel, count(*) AS customers_credited, round(sum(CAST(r AS DECIMAL(18,2))), 0) AS rev,
    round(sum(CAST(m AS DECIMAL(18,2))), 0) AS margin
  FROM credits GROUP BY 1, 2
)
SELECT model, channel, customers_credited, CAST(rev AS DOUBLE) AS revenue_credited, CAST(margin AS DOUBLE) AS margin_credited,
  CAST(round(CAST(CAST(100.0 * CAST(rev AS DOUBLE) / nullif(CAST(sum(rev) OVER (PARTITION BY model) AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS pct_of_revenue,
  CAST(round(CAST(CAST(CAST(rev AS DOUBLE) / customers_credited AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS revenue_per_customer
FROM g
