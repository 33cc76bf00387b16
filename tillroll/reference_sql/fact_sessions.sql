-- uses prelude
final_rows AS (SELECT * FROM fact_sessions)
SELECT * FROM final_rows
