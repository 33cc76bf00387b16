-- uses prelude
lines AS (
  SELECT CAST(date_trunc('quarter', order_date) AS DATE) AS q, f.*, p.category, u.region, d.name AS centre
  FROM fact_order_items f LEFT JOIN stg_products p USING (product_id) LEFT JOIN stg_users u ON f.user_id = u.user_id
  LEFT JOIN distribution_centers d ON d.id = f.distribution_center_id
  WHERE date_trunc('quarter', order_date) + INTERVAL 3 MONTH <= DATE '2026-09-01'
),
cuts AS (
  SELECT *, 'company' AS cut, 'all' AS value FROM lines
  UNION ALL SELECT *, 'category', category FROM lines
  UNION ALL SELECT *, 'region', region FROM lines
  UNION ALL SELECT *, 'distribution center', centre FROM lines
),
measured AS (
  SELECT q, cut, value, 'return rate' AS measure, CASE WHEN is_returned THEN 100.0 ELSE 0.0 END AS x FROM cuts WHERE is_cancelled = false
  UNION ALL SELECT q, cut, value, 'cancellation rate', CASE WHEN is_cancelled THEN 100.0 ELSE 0.0 END FROM cuts
  UNION ALL SELECT q, cut, value, 'delivery hours', CAST(hours_ship_to_delivery AS DOUBLE) FROM cuts WHERE hours_ship_to_delivery IS NOT NULL
),
now AS (
  SELECT q, cut, value, measure, count(*) AS items, avg(x) AS current_value FROM measured WHERE value IS NOT NULL GROUP BY ALL
),
earlier AS (
  SELECT n.q, n.cut, n.value, n.measure, count(m.x) AS baseline_items, avg(m.x) AS baseline
  FROM now n LEFT JOIN measured m ON m.cut = n.cut AND m.value = n.value AND m.measure = n.measure AND m.q < n.q AND m.q >= n.q - INTERVAL 1 YEAR
  GROUP BY ALL
),
spread AS (
  SELECT n.q, n.measure, stddev_pop(m.x) AS s
  FROM (SELECT DISTINCT q, measure FROM now) n JOIN measured m
    ON m.cut = 'company' AND m.measure = n.measure AND m.q < n.q AND m.q >= n.q - INTERVAL 1 YEAR
  GROUP BY ALL
)
SELECT q AS quarter_start, cut, value, measure, items, current_value, baseline_items, baseline,
  CASE WHEN baseline_items > 0 THEN 3 * s * sqrt(1.0 / items + 1.0 / baseline_items) END AS control_limit,
  CASE WHEN baseline_items > 0 THEN abs(current_value - baseline) > 3 * s * sqrt(1.0 / items + 1.0 / baseline_items) END AS is_exception
FROM now JOIN earlier USING (q, cut, value, measure) LEFT JOIN spread USING (q, measure)
