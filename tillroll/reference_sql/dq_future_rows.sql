SELECT 'future-dated order_items' AS check_name, 'BLOCKER' AS severity, count(*) AS failing_rows
FROM order_items WHERE created_at > TIMESTAMP '2026-09-17 23:59:59' UNION ALL
SELECT 'future-dated events' AS check_name, 'BLOCKER' AS severity, count(*) AS failing_rows
FROM web_events WHERE created_at > TIMESTAMP '2026-09-17 23:59:59' UNION ALL
SELECT 'future-dated order_items without a parent order' AS check_name, 'INFO' AS severity, count(*) AS failing_rows
FROM order_items i WHERE created_at > TIMESTAMP '2026-09-17 23:59:59'
  AND NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = i.order_id)
