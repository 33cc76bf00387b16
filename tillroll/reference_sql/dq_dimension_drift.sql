SELECT 'inventory_items product details disagree with products' AS check_name, 'WATCH' AS severity, count(*) AS failing_rows
FROM inventory_items u JOIN products p ON p.id = u.product_id
WHERE u.product_category <> p.category OR u.product_brand <> p.brand OR u.product_department <> p.department
