WITH priced AS (
  SELECT *, CAST(retail_price AS DECIMAL(18,2)) AS retail, CAST(retail_price AS DECIMAL(18,2)) - CAST(cost AS DECIMAL(18,2)) AS margin
  FROM {raw}.products
)
SELECT id AS product_id,
  CASE WHEN name IS NULL OR trim(name) = '' THEN 'Unknown' ELSE trim(name) END AS product_name,
  CASE WHEN category IS NULL OR trim(category) = '' THEN 'Unknown' ELSE trim(category) END AS category,
  CASE WHEN brand IS NULL OR trim(brand) = '' THEN 'Unknown' ELSE trim(brand) END AS brand,
  CASE WHEN department IS NULL OR trim(department) = '' THEN 'Unknown' ELSE trim(department) END AS department,
  sku, cost AS list_cost, retail_price,
  CAST(margin AS DOUBLE) AS list_margin_amount,
  CAST(round(try_divide(100 * margin, retail), 1) AS DOUBLE) AS list_margin_pct,
  distribution_center_id, retail_price < 1 AS is_price_suspect, category IS NULL OR brand IS NULL AS has_missing_attributes
FROM priced
