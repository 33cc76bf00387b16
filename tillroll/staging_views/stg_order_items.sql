WITH lines AS (
  SELECT DISTINCT *, CAST(sale_price AS DECIMAL(18,2)) AS price, status = 'Cancelled' AS is_cancelled, status = 'Returned' AS is_returned
  FROM {raw}.order_items WHERE created_at <= {as_of}
),
costed AS (
  SELECT l.*, u.product_distribution_center_id AS distribution_center_id, coalesce(u.cost, p.cost) AS unit_cost, p.retail_price
  FROM lines l
  LEFT JOIN {raw}.inventory_items u ON l.inventory_item_id = u.id AND u.created_at <= {as_of}
  LEFT JOIN {raw}.products p ON l.product_id = p.id
)
SELECT id AS order_item_id, order_id, user_id, product_id, inventory_item_id, distribution_center_id, status AS item_status,
  created_at AS order_ts, to_date(created_at) AS order_date, trunc(to_date(created_at), 'month') AS order_month,
  shipped_at, delivered_at, returned_at, sale_price, unit_cost, is_cancelled, is_returned,
  NOT (is_cancelled OR is_returned) AS is_net_sale,
  CASE WHEN is_cancelled THEN 0D ELSE sale_price END AS gross_revenue,
  CASE WHEN is_cancelled OR is_returned THEN 0D ELSE sale_price END AS net_revenue,
  CASE WHEN is_cancelled OR is_returned THEN 0D ELSE CAST(price - CAST(unit_cost AS DECIMAL(18,2)) AS DOUBLE) END AS gross_margin,
  CAST(CAST(retail_price AS DECIMAL(18,2)) - price AS DOUBLE) AS discount_amount,
  shipped_at IS NULL OR shipped_at >= created_at AS has_valid_ship_timeline,
  CASE WHEN shipped_at >= created_at THEN timestampdiff(HOUR, created_at, shipped_at) END AS hours_order_to_ship,
  CASE WHEN delivered_at >= shipped_at THEN timestampdiff(HOUR, shipped_at, delivered_at) END AS hours_ship_to_delivery,
  CASE WHEN delivered_at >= created_at AND shipped_at >= created_at THEN timestampdiff(HOUR, created_at, delivered_at) END
    AS hours_order_to_delivery,
  timestampdiff(DAY, delivered_at, returned_at) AS days_delivered_to_return
FROM costed
