-- over weekly_business_review
SELECT * FROM (
  SELECT *, CAST(round(CAST(CAST(100 * (net_revenue - lag(net_revenue) OVER w) / nullif(lag(net_revenue) OVER w, 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS revenue_qoq_pct
  FROM (
    SELECT CAST(date_trunc('quarter', week_start) AS DATE) AS quarter_start, CAST(round(sum(CAST(net_revenue AS DECIMAL(18,2))), 0) AS DOUBLE) AS net_revenue,
      CAST(round(sum(CAST(gross_margin AS DECIMAL(18,2))), 0) AS DOUBLE) AS gross_margin, CAST(round(CAST(CAST(100 * sum(gross_margin) / nullif(sum(net_revenue), 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS margin_pct,
      CAST(sum(orders) AS BIGINT) AS orders, CAST(round(CAST(CAST(CAST(sum(CAST(net_revenue AS DECIMAL(18,2))) AS DOUBLE) / nullif(sum(orders), 0) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_order_value,
      CAST(sum(new_customers) AS BIGINT) AS new_customers,
      CAST(round(CAST(CAST(avg(CAST(return_rate_pct AS DECIMAL(9,1))) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS avg_return_rate_pct
    FROM weekly_business_review GROUP BY 1
  ) WINDOW w AS (ORDER BY quarter_start)
) ORDER BY quarter_start DESC LIMIT 12
