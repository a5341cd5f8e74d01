SELECT 'default' AS namespace_name, 'lottery' AS table_name, count(*) AS row_count, 9 AS column_count,
       NULL AS partition_column
FROM stored_draws
UNION ALL
SELECT 'nyc', 'taxis', count(*), 5, 'vendor_id' FROM taxi_trips
