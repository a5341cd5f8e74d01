WITH held AS (
    SELECT game_id, draw_date,
           list(DISTINCT [winning_number_1, winning_number_2, winning_number_3, winning_number_4, winning_number_5,
                          winning_number_6, multiplier]::VARCHAR) AS results
    FROM stored_draws
    GROUP BY ALL
), classified AS (
    SELECT run_id,
           CASE WHEN reason IS NOT NULL THEN 'unstorable'
                WHEN results IS NULL THEN 'not_stored'
                WHEN list_contains(results, (numbers[1:6] || [multiplier])::VARCHAR) THEN 'already_stored'
                ELSE 'conflicting' END AS verdict
    FROM decoded_messages JOIN publish_runs USING (run_id) LEFT JOIN held USING (game_id, draw_date)
)
SELECT run_id, game_id,
       count(*) FILTER (verdict = 'unstorable') AS unstorable,
       count(*) FILTER (verdict = 'already_stored') AS already_stored,
       count(*) FILTER (verdict = 'conflicting') AS conflicting,
       count(*) FILTER (verdict = 'not_stored') AS not_stored
FROM publish_runs LEFT JOIN classified USING (run_id)
WHERE outcome = 'committed'
GROUP BY ALL
