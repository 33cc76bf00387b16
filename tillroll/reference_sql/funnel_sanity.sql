-- over fact_sessions
SELECT count(*) AS sessions,
  CAST(round(CAST(CAST(100.0 * count(*) FILTER (WHERE reached_purchase) / nullif(count(*), 0) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS conversion_pct,
  CAST(round(CAST(CAST(100.0 * count(*) FILTER (WHERE is_signed_in) / nullif(count(*), 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS signed_in_pct,
  CAST(coalesce(sum(items_purchased), 0) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)
    WHERE created_at <= TIMESTAMP '2026-09-17 23:59:59') AS BIGINT) AS purchases_minus_fact_rows
FROM fact_sessions
