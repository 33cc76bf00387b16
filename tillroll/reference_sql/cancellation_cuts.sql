-- uses prelude
lines AS (
  SELECT f.*, p.category, p.department, p.brand,
    CASE WHEN p.retail_price < 25 THEN '1. Under $25' WHEN p.retail_price < 50 THEN '2. $25-$50'
         WHEN p.retail_price < 100 THEN '3. $50-$100' WHEN p.retail_price < 250 THEN '4. $100-$250' ELSE '5. $250+' END AS price_band
  FROM fact_order_items f JOIN stg_products p USING (product_id)
),
pos AS (
  SELECT user_id, order_date, order_id,
    dense_rank() OVER (PARTITION BY user_id ORDER BY order_date, order_id) AS order_position_all_orders
  FROM (SELECT DISTINCT user_id, order_date, order_id FROM lines)
),
sizes AS (SELECT order_id, count(*) AS items_in_order, sum(CAST(sale_price AS DECIMAL(18,2))) AS v FROM lines GROUP BY order_id),
features AS (
SELECT l.order_item_id, l.order_id, l.user_id, l.order_date, l.order_month, CAST(year(l.order_date) AS BIGINT) AS order_year,
  dayname(l.order_date) AS order_day_name, l.is_cancelled, l.sale_price, p.order_position_all_orders,
  l.category, l.department, l.brand, l.price_band, d.name AS distribution_center_name,
  u.market, u.region, u.signup_channel, u.age, u.gender, s.items_in_order, CAST(round(s.v, 2) AS DOUBLE) AS order_value
FROM lines l
JOIN pos p ON p.user_id IS NOT DISTINCT FROM l.user_id AND p.order_date = l.order_date AND p.order_id = l.order_id
JOIN sizes s ON s.order_id = l.order_id
LEFT JOIN distribution_centers d ON d.id = l.distribution_center_id
LEFT JOIN stg_users u ON u.user_id = l.user_id
),
cut_rows AS (
  SELECT 'all' AS cut, 'all' AS value, is_cancelled, sale_price FROM features
  UNION ALL SELECT 'order position', CASE WHEN order_position_all_orders = 1 THEN '1' WHEN order_position_all_orders = 2 THEN '2' ELSE '3+' END, is_cancelled, sale_price FROM features
  UNION ALL SELECT 'region', region, is_cancelled, sale_price FROM features
  UNION ALL SELECT 'market', market, is_cancelled, sale_price FROM features
  UNION ALL SELECT 'signup channel', signup_channel, is_cancelled, sale_price FROM features
  UNION ALL SELECT 'price band', price_band, is_cancelled, sale_price FROM features
  UNION ALL SELECT 'items in order', CASE WHEN items_in_order = 1 THEN '1 item' WHEN items_in_order = 2 THEN '2 items' WHEN items_in_order = 3 THEN '3 items' ELSE '4+ items' END, is_cancelled, sale_price FROM features
  UNION ALL SELECT 'warehouse', distribution_center_name, is_cancelled, sale_price FROM features
  UNION ALL SELECT 'department', department, is_cancelled, sale_price FROM features
  UNION ALL SELECT 'day of week', order_day_name, is_cancelled, sale_price FROM features
  UNION ALL SELECT 'year', CAST(order_year AS VARCHAR), is_cancelled, sale_price FROM features
),
g AS (
  SELECT cut, value, count(*) AS items, count(*) FILTER (WHERE is_cancelled) AS cancelled,
    coalesce(sum(CASE WHEN is_cancelled THEN CAST(sale_price AS DECIMAL(18,2)) END), 0) AS lost
  FROM cut_rows GROUP BY cut, value
),
r AS (
  SELECT *, CAST(round(CAST(CAST(100.0 * cancelled / items AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS rate,
    row_number() OVER (PARTITION BY cut ORDER BY items DESC, value NULLS FIRST) AS mrank
  FROM g
),
kept AS (SELECT * FROM r WHERE cut <> 'market' OR mrank <= 8)
SELECT cut, value, items, cancelled, rate AS cancellation_rate_pct, CAST(round(lost, 0) AS DOUBLE) AS revenue_lost,
  CAST(round(CAST(CAST(rate - max(CASE WHEN cut = 'all' THEN rate END) OVER () AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS points_vs_average,
  CAST(round(CAST(CAST(max(rate) OVER (PARTITION BY cut) - min(rate) OVER (PARTITION BY cut) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS spread_within_cut
FROM kept
