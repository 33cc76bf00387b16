-- over fact_order_items
SELECT count(*) AS items, count(*) FILTER (WHERE discount_amount > 0) AS items_below_list,
  CAST(round(CAST(CAST(100.0 * count(*) FILTER (WHERE discount_amount > 0) / nullif(count(*), 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS pct_below_list,
  count(*) FILTER (WHERE discount_amount = 0) AS items_at_list,
  CAST(round(CAST(CAST(100.0 * count(*) FILTER (WHERE discount_amount = 0) / nullif(count(*), 0) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS pct_at_list,
  CAST(round(CAST(CAST(avg(discount_amount) FILTER (WHERE discount_amount > 0) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_discount_where_discounted
FROM fact_order_items
