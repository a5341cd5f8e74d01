WITH balls AS (
    SELECT game_id, 'main' AS pool, unnest(mains) AS ball FROM distinct_draws
    UNION ALL
    SELECT game_id, 'bonus', winning_number_6 FROM distinct_draws
), games AS (
    SELECT game_id, count(*) AS all_draws FROM distinct_draws GROUP BY game_id
)
SELECT game_id, pool, ball, count(*) AS draws, count(*) / all_draws AS draw_share,
       (rank() OVER (PARTITION BY game_id, pool ORDER BY count(*) DESC))::INTEGER AS frequency_rank
FROM balls JOIN games USING (game_id)
GROUP BY game_id, pool, ball, all_draws
