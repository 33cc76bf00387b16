SELECT 'country values needing cleanup' AS check_name, 'WATCH' AS severity, count(*) AS failing_rows
FROM users WHERE country IN ('Brasil', 'Deutschland', 'España', 'Espana') UNION ALL
SELECT 'countries with under 50 customers' AS check_name, 'INFO' AS severity, count(*) AS failing_rows
FROM (SELECT country FROM users GROUP BY country HAVING count(*) < 50)
