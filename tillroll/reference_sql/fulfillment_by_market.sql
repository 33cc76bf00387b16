-- over fact_order_items, stg_users
SELECT f.order_item_id, u.region, u.market, u.country, f.order_date, year(f.order_date) AS order_year, f.user_id, f.sale_price,
  f.net_revenue, f.gross_margin, f.is_cancelled, f.is_returned, f.is_net_sale, f.hours_ship_to_delivery,
  f.hours_order_to_delivery, f.has_valid_ship_timeline
FROM fact_order_items f JOIN stg_users u USING (user_id)
