-- uses prelude
final_rows AS (SELECT * FROM stg_products)
SELECT * FROM final_rows
