SELECT * EXCLUDE (loaded_at) FROM stored_draws
UNION ALL
SELECT * EXCLUDE (record_id) FROM storable_records
