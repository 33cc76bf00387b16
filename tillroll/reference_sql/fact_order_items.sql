-- uses prelude
final_rows AS (SELECT * FROM fact_order_items)
SELECT * FROM final_rows
