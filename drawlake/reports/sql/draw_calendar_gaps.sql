WITH stored_days AS (
    SELECT DISTINCT game_id, draw_day, true AS is_stored FROM dated_rows WHERE draw_day IS NOT NULL
), all_days AS (
    SELECT game_id, unnest(generate_series(min(draw_day), max(draw_day), INTERVAL 1 DAY))::DATE AS draw_day
    FROM stored_days GROUP BY game_id
), scheduled AS (
    SELECT d.* FROM all_days d ASOF JOIN game_rules r ON r.game_id = d.game_id AND d.draw_day >= r.valid_from
    WHERE list_contains(draw_weekdays, isodow(draw_day))
), numbered AS (
    SELECT *, count(is_stored) OVER (PARTITION BY game_id ORDER BY draw_day) AS stored_so_far
    FROM scheduled LEFT JOIN stored_days USING (game_id, draw_day)
)
SELECT game_id, min(draw_day) AS gap_start, max(draw_day) AS gap_end, count(*) AS missed_days
FROM numbered WHERE is_stored IS NULL
GROUP BY game_id, stored_so_far
