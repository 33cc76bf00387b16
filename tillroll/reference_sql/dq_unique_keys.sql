WITH
a AS (SELECT count(*) AS n FROM (SELECT id FROM users GROUP BY id HAVING count(*) > 1)),
b AS (SELECT count(*) AS n FROM (SELECT order_id FROM order_headers GROUP BY order_id HAVING count(*) > 1)),
c AS (SELECT count(*) AS n FROM (SELECT id FROM order_items GROUP BY id HAVING count(*) > 1)),
d AS (SELECT count(*) AS n FROM (SELECT id FROM products GROUP BY id HAVING count(*) > 1)),
e AS (SELECT count(*) AS n FROM (SELECT id FROM inventory_items GROUP BY id HAVING count(*) > 1)),
f AS (SELECT count(*) AS n FROM (SELECT inventory_item_id FROM order_items GROUP BY inventory_item_id HAVING count(*) > 1))
SELECT 'duplicate key: users.id' AS check_name, 'BLOCKER' AS severity, n AS failing_rows FROM a
UNION ALL SELECT 'duplicate key: order_headers.order_id', 'BLOCKER', n FROM b
UNION ALL SELECT 'duplicate key: order_items.id', 'BLOCKER', n FROM c
UNION ALL SELECT 'duplicate key: products.id', 'BLOCKER', n FROM d
UNION ALL SELECT 'duplicate key: inventory_items.id', 'BLOCKER', n FROM e
UNION ALL SELECT 'inventory unit sold more than once', 'BLOCKER', n FROM f
