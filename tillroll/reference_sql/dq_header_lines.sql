WITH lines AS (SELECT order_id, count(*) AS n FROM order_items GROUP BY order_id),
st AS (
  SELECT h.order_id, bool_or(i.status = h.status) AS same
  FROM order_headers h JOIN order_items i ON i.order_id = h.order_id GROUP BY h.order_id
)
SELECT 'order.num_of_item disagrees with line count' AS check_name, 'WATCH' AS severity,
  (SELECT count(*) FROM order_headers h LEFT JOIN lines l USING (order_id) WHERE h.num_of_item <> coalesce(l.n, 0)) AS failing_rows
UNION ALL
SELECT 'order status disagrees with all its line statuses', 'WATCH', (SELECT count(*) FROM st WHERE NOT coalesce(same, false))
