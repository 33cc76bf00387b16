-- uses prelude
stock AS (
  SELECT product_id, distribution_center_id,
    count(*) FILTER (WHERE is_on_hand) AS units_on_hand,
    sum(CASE WHEN is_on_hand THEN CAST(unit_cost AS DECIMAL(18,2)) ELSE 0 END) AS cost,
    avg(CASE WHEN is_on_hand THEN days_in_stock END) AS age,
    count(*) FILTER (WHERE NOT is_on_hand) AS units_sold_lifetime
  FROM stg_inventory_items GROUP BY 1, 2
),
demand AS (
  SELECT product_id, distribution_center_id, count(*) AS u90, sum(CAST(net_revenue AS DECIMAL(18,2))) AS r90
  FROM stg_order_items WHERE is_net_sale AND order_date > DATE '2026-06-19' GROUP BY 1, 2
)
SELECT DATE '2026-09-17' AS snapshot_date, s.product_id, s.distribution_center_id, s.units_on_hand,
  CAST(round(s.cost, 2) AS DOUBLE) AS stock_value_at_cost,
  CAST(round(CAST(CAST(s.age AS VARCHAR) AS DECIMAL(38,12)), 0) AS DOUBLE) AS avg_days_in_stock,
  s.units_sold_lifetime, coalesce(d.u90, 0) AS units_sold_90d, coalesce(CAST(round(d.r90, 2) AS DOUBLE), 0.0) AS net_revenue_90d,
  CAST(round(CAST(CAST(coalesce(d.u90, 0) / 90.0 AS VARCHAR) AS DECIMAL(38,12)), 3) AS DOUBLE) AS avg_daily_demand,
  CAST(round(CAST(CAST(s.units_on_hand / (d.u90 / 90.0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS days_of_cover,
  CASE WHEN s.units_on_hand = 0 THEN 'Out of stock' WHEN d.u90 IS NULL THEN 'Dead stock'
       WHEN s.units_on_hand / (d.u90 / 90.0) < 14 THEN 'Stockout risk'
       WHEN s.units_on_hand / (d.u90 / 90.0) > 180 THEN 'Overstocked' ELSE 'Healthy' END AS stock_status
FROM stock s LEFT JOIN demand d ON s.product_id = d.product_id AND s.distribution_center_id = d.distribution_center_id
