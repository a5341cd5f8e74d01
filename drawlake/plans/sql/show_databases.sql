SELECT 'default' AS namespace_name, 1::BIGINT AS table_count, count(*) AS row_count FROM stored_draws
UNION ALL
SELECT 'nyc', 1, count(*) FROM taxi_trips
