WITH holdings AS (
    SELECT game_id, draw_date, file_id, landed_at,
           list_sort(list(DISTINCT [
               winning_number_1, winning_number_2, winning_number_3, winning_number_4, winning_number_5, winning_number_6,
               multiplier]::VARCHAR)) AS results
    FROM storable_lines JOIN draw_files USING (file_id)
    WHERE game_id IS NOT NULL
    GROUP BY ALL
), openings AS (
    SELECT * FROM holdings
    QUALIFY results IS DISTINCT FROM lag(results) OVER (PARTITION BY game_id, draw_date ORDER BY landed_at, file_id)
)
SELECT game_id, draw_date, (row_number() OVER versions)::INTEGER AS version_no, file_id,
       len(results) AS result_count, landed_at AS valid_from, lead(landed_at) OVER versions AS valid_to
FROM openings
WINDOW versions AS (PARTITION BY game_id, draw_date ORDER BY landed_at, file_id)
