SELECT order_id, user_id, status AS order_status, created_at AS order_ts, CAST(created_at AS DATE) AS order_date,
  CAST(date_trunc('month', created_at) AS DATE) AS order_month, shipped_at, delivered_at, returned_at,
  num_of_item AS header_item_count, status = 'Cancelled' AS is_cancelled, status = 'Returned' AS is_returned
FROM order_headers WHERE created_at <= TIMESTAMP '2026-09-17 23:59:59'
