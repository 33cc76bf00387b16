-- uses prelude
final_rows AS (SELECT * FROM stg_events)
SELECT * FROM final_rows
