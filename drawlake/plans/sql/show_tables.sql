SELECT 'lottery' AS table_name, count(*) AS row_count FROM stored_draws
