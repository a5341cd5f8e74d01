WITH pairs AS (
    SELECT file_id, game_id, lag(file_id) OVER (PARTITION BY game_id ORDER BY landed_at, file_id) AS previous_file_id
    FROM draw_files WHERE game_id IS NOT NULL
    QUALIFY previous_file_id IS NOT NULL
), holdings AS (
    SELECT file_id, draw_date,
           list_sort(list(DISTINCT [
               winning_number_1, winning_number_2, winning_number_3, winning_number_4, winning_number_5, winning_number_6,
               multiplier]::VARCHAR)) AS results
    FROM storable_lines GROUP BY ALL
), earlier AS (
    SELECT p.file_id, draw_date, results FROM pairs p JOIN holdings h ON h.file_id = p.previous_file_id
), dates AS (
    SELECT file_id, earlier.results AS was, holdings.results AS now
    FROM earlier FULL JOIN holdings USING (file_id, draw_date)
)
SELECT file_id, game_id, previous_file_id,
       count(now) FILTER (was IS NULL) AS dates_added, count(was) FILTER (now IS NULL) AS dates_removed,
       count(*) FILTER (was <> now) AS dates_changed, count(*) FILTER (was = now) AS dates_same
FROM pairs LEFT JOIN dates USING (file_id)
GROUP BY ALL
