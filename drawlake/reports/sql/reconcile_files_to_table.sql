WITH uploaded AS (
    SELECT game_id, draw_date, list(DISTINCT [
               winning_number_1, winning_number_2, winning_number_3, winning_number_4, winning_number_5, winning_number_6,
               multiplier]::VARCHAR) AS results
    FROM storable_lines JOIN draw_files USING (file_id) WHERE game_id IS NOT NULL GROUP BY ALL
), held AS (
    SELECT game_id, draw_date, list(DISTINCT [
               winning_number_1, winning_number_2, winning_number_3, winning_number_4, winning_number_5, winning_number_6,
               multiplier]::VARCHAR) AS results
    FROM stored_draws WHERE draw_date IS NOT NULL GROUP BY ALL
)
SELECT game_id, draw_date,
       CASE WHEN h.results IS NULL THEN 'only_files' WHEN u.results IS NULL THEN 'only_table' ELSE 'differs' END AS status,
       coalesce(len(u.results), 0) AS file_results, coalesce(len(h.results), 0) AS stored_results,
       coalesce(len(list_intersect(u.results, h.results)), 0) AS shared_results
FROM uploaded u FULL JOIN held h USING (game_id, draw_date)
WHERE list_sort(u.results) IS DISTINCT FROM list_sort(h.results)
