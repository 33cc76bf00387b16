-- uses prelude
final_rows AS (SELECT * FROM stg_inventory_items)
SELECT * FROM final_rows
