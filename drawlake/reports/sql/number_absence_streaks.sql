WITH appearances AS (
    SELECT DISTINCT game_id, draw_date, unnest(mains) AS ball, true AS appears FROM distinct_draws
), grid AS (
    SELECT *, count(appears) OVER (PARTITION BY game_id, ball ORDER BY draw_date) AS seen_so_far
    FROM (SELECT DISTINCT game_id, draw_date FROM appearances)
    JOIN (SELECT DISTINCT game_id, ball FROM appearances) USING (game_id)
    LEFT JOIN appearances USING (game_id, draw_date, ball)
), stretches AS (
    SELECT game_id, ball, seen_so_far, max(draw_date) FILTER (appears) AS seen_on, count(*) - count(appears) AS absence
    FROM grid GROUP BY ALL
)
SELECT game_id, ball, max(seen_on) AS last_seen, arg_max(absence, seen_so_far) AS current_absence,
       max(absence) AS longest_absence
FROM stretches
GROUP BY ALL
