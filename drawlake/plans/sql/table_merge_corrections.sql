WITH winning AS (
    SELECT game_id, l.*
    FROM storable_lines l JOIN draw_files USING (file_id)
    WHERE game_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY game_id, draw_date ORDER BY landed_at DESC, file_id DESC) = 1
)
SELECT * EXCLUDE (loaded_at) FROM stored_draws ANTI JOIN winning USING (game_id, draw_date)
UNION ALL BY NAME
SELECT * FROM winning
