-- over fulfillment_by_market
SELECT 'Asia Pacific' AS region, customers_last_12m, items_last_12m, revenue_last_12m, margin_last_12m,
  CAST(round(CAST(CAST(3.5 * items_last_12m AS VARCHAR) AS DECIMAL(38,12)), 0) AS DOUBLE) AS units_at_current_cover, CAST(round(CAST(CAST(0.25 * items_last_12m AS VARCHAR) AS DECIMAL(38,12)), 0) AS DOUBLE) AS units_at_90_day_cover,
  apac_median_hours, us_median_hours, apac_median_hours - us_median_hours AS delivery_gap_hours,
  CAST(round(CAST(CAST((apac_median_hours - us_median_hours) / 24.0 AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS delivery_gap_days
FROM (
  SELECT count(DISTINCT user_id) AS customers_last_12m, count(*) FILTER (WHERE is_net_sale) AS items_last_12m,
    coalesce(CAST(round(sum(CAST(net_revenue AS DECIMAL(18,2))), 0) AS DOUBLE), 0) AS revenue_last_12m, coalesce(CAST(round(sum(CAST(gross_margin AS DECIMAL(18,2))), 0) AS DOUBLE), 0) AS margin_last_12m
  FROM fulfillment_by_market WHERE region = 'Asia Pacific' AND order_date > DATE '2025-09-17'
), (
  SELECT quantile_disc(hours_ship_to_delivery, 0.5) FILTER (WHERE region = 'Asia Pacific') AS apac_median_hours,
    quantile_disc(hours_ship_to_delivery, 0.5) FILTER (WHERE region = 'North America') AS us_median_hours
  FROM fulfillment_by_market
)
