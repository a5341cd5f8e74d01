SELECT 'default' AS namespace_name, 'lottery' AS table_name, count(*) AS row_count FROM stored_draws
