SELECT order_id, user_id, status AS order_status, created_at AS order_ts, to_date(created_at) AS order_date,
  trunc(to_date(created_at), 'month') AS order_month, shipped_at, delivered_at, returned_at, num_of_item AS header_item_count,
  status = 'Cancelled' AS is_cancelled, status = 'Returned' AS is_returned
FROM {raw}.order_headers WHERE created_at <= {as_of}
