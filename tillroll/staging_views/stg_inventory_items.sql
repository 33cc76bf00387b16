SELECT id AS inventory_item_id, product_id, created_at AS stocked_ts, to_date(created_at) AS stocked_date,
  sold_at AS sold_ts, to_date(sold_at) AS sold_date, cost AS unit_cost, product_distribution_center_id AS distribution_center_id,
  sold_at IS NULL OR sold_at > {as_of} AS is_on_hand,
  CAST(datediff({as_of_date}, to_date(created_at)) AS BIGINT) AS days_in_stock
FROM {raw}.inventory_items WHERE created_at <= {as_of}
