WITH
a AS (SELECT count(*) AS n FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = i.order_id)),
b AS (SELECT count(*) AS n FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.id = i.user_id)),
c AS (SELECT count(*) AS n FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.id = i.product_id)),
d AS (SELECT count(*) AS n FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM inventory_items v WHERE v.id = i.inventory_item_id)),
e AS (SELECT count(*) AS n FROM products p WHERE NOT EXISTS (SELECT 1 FROM distribution_centers d WHERE d.id = p.distribution_center_id)),
f AS (SELECT count(*) AS n FROM web_events WHERE user_id IS NULL)
SELECT 'orphan: order_item without order' AS check_name, 'BLOCKER' AS severity, n AS failing_rows FROM a
UNION ALL SELECT 'orphan: order_item without user', 'BLOCKER', n FROM b
UNION ALL SELECT 'orphan: order_item without product', 'BLOCKER', n FROM c
UNION ALL SELECT 'orphan: order_item without inventory unit', 'BLOCKER', n FROM d
UNION ALL SELECT 'orphan: product without distribution center', 'WATCH', n FROM e
UNION ALL SELECT 'events with no user_id', 'INFO', n FROM f
