SELECT 'sale_price is zero or negative' AS check_name, 'BLOCKER' AS severity, count(*) AS failing_rows FROM order_items WHERE sale_price <= 0 UNION ALL
SELECT 'product retail_price under $1' AS check_name, 'WATCH' AS severity, count(*) AS failing_rows FROM products WHERE retail_price < 1 UNION ALL
SELECT 'product cost above retail price' AS check_name, 'WATCH' AS severity, count(*) AS failing_rows FROM products WHERE cost > retail_price UNION ALL
SELECT 'product cost is null or zero' AS check_name, 'WATCH' AS severity, count(*) AS failing_rows FROM products WHERE cost IS NULL OR cost = 0 UNION ALL
SELECT 'sale_price more than double retail price' AS check_name, 'WATCH' AS severity, count(*) AS failing_rows
FROM order_items i JOIN products p ON p.id = i.product_id WHERE i.sale_price > 2 * p.retail_price
