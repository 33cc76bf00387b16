-- uses prelude
g AS (
  SELECT channel, channel_is_paid, count(*) AS sessions, count(*) FILTER (WHERE reached_product) AS prod,
    count(*) FILTER (WHERE reached_cart) AS carts, count(*) FILTER (WHERE reached_purchase) AS purch,
    sum(event_count) AS pages, sum(session_seconds) AS secs, count(*) FILTER (WHERE is_signed_in) AS signed
  FROM fact_sessions GROUP BY 1, 2
)
SELECT channel, channel_is_paid, sessions,
  CAST(round(CAST(CAST(100.0 * sessions / sum(sessions) OVER () AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS pct_of_traffic,
  CAST(round(CAST(CAST(100.0 * prod / sessions AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS pct_reaching_product,
  CAST(round(CAST(CAST(100.0 * carts / sessions AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS pct_reaching_cart,
  CAST(round(CAST(CAST(100.0 * purch / sessions AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS conversion_pct,
  CAST(round(CAST(CAST(100.0 * purch / nullif(carts, 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS cart_to_purchase_pct,
  CAST(round(CAST(CAST(1.0 * pages / sessions AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS avg_pages_viewed,
  CAST(round(CAST(CAST(1.0 * secs / sessions / 60 AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS avg_minutes_on_site,
  CAST(round(CAST(CAST(100.0 * signed / sessions AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS pct_signed_in,
  CAST(round(CAST(CAST(100.0 * purch / sessions - 100.0 * sum(purch) OVER () / sum(sessions) OVER () AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS conversion_vs_site_avg_pts
FROM g
