SELECT 'purchase events vs order_items rows' AS check_name, 'INFO' AS severity,
  (SELECT count(*) FROM web_events WHERE event_type = 'purchase') - (SELECT count(*) FROM order_items) AS failing_rows
