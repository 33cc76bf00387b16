-- uses prelude
final_rows AS (SELECT * FROM stg_users)
SELECT * FROM final_rows
