SELECT 'products with null category or brand' AS check_name, 'WATCH' AS severity, count(*) AS failing_rows
FROM products WHERE category IS NULL OR brand IS NULL UNION ALL
SELECT 'users with null country' AS check_name, 'WATCH' AS severity, count(*) AS failing_rows FROM users WHERE country IS NULL UNION ALL
SELECT 'events with null session_id' AS check_name, 'WATCH' AS severity, count(*) AS failing_rows FROM web_events WHERE session_id IS NULL
