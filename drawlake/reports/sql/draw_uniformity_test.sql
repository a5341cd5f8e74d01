WITH lawful AS (
    SELECT d.game_id, valid_from, main_max::INTEGER AS balls, mains
    FROM distinct_draws d ASOF JOIN game_rules r ON r.game_id = d.game_id AND d.draw_day >= r.valid_from
    WHERE main_max > 5 AND mains[1] >= 1 AND mains[5] <= main_max
), every_ball AS (
    SELECT game_id, valid_from, balls, count(*) AS draws, unnest(generate_series(1, balls)) AS ball
    FROM lawful GROUP BY game_id, valid_from, balls
), counts AS (
    SELECT game_id, valid_from, ball, count(*) AS seen
    FROM (SELECT game_id, valid_from, unnest(mains) AS ball FROM lawful) GROUP BY ALL
)
SELECT game_id, valid_from, draws,
       (balls - 1) / (balls - 5) * sum(pow(coalesce(seen, 0) - 5 * draws / balls, 2) / (5 * draws / balls)) AS chi_square,
       balls - 1 AS degrees_of_freedom
FROM every_ball LEFT JOIN counts USING (game_id, valid_from, ball)
GROUP BY game_id, valid_from, draws, balls
