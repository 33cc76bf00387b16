-- uses prelude
final_rows AS (SELECT * FROM stg_order_items)
SELECT * FROM final_rows
